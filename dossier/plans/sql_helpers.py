"""Small builders for the DuckDB statements that check the Spark jobs.

They only assemble SQL text from column lists; nothing here runs a query.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def q(name: str) -> str:
    """A quoted SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


def num(col: str) -> str:
    """A number with NaN turned into null."""
    x = f"CAST({q(col)} AS DOUBLE)"
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def txt(col: str) -> str:
    """A string with the missing-value tokens turned into null."""
    return f"CASE WHEN {q(col)} IN ('', 'NA') THEN NULL ELSE {q(col)} END"


def cat(col: str) -> str:
    """A string as a category, every missing form being 'NULL'."""
    return f"coalesce({txt(col)}, 'NULL')"


def ratio(a: str, b: str) -> str:
    """``a / b``, null on a missing operand or a zero divisor."""
    return f"({num(a)} / nullif({num(b)}, 0))"


def weighted(col: str, skip: bool = False, month: str = "MONTHS_BALANCE") -> str:
    """Recency-weighted mean with weight -1/month."""
    x = num(col)
    w = f"(-1.0 / nullif(CAST({q(month)} AS DOUBLE), 0))"
    ok = f"({x} IS NOT NULL AND {w} IS NOT NULL)"
    if skip:
        return (f"(sum(CASE WHEN {ok} THEN {x} * {w} END) / "
                f"nullif(sum(CASE WHEN {ok} THEN {w} END), 0))")
    return f"CASE WHEN count(*) FILTER (WHERE NOT {ok}) = 0 THEN sum({x} * {w}) / nullif(sum({w}), 0) END"


def select_list(items: Mapping[str, str] | Iterable[tuple[str, str]]) -> str:
    """``expr AS name`` pairs joined by commas."""
    pairs = items.items() if isinstance(items, Mapping) else items
    return ",\n  ".join(f"{e} AS {q(n)}" for n, e in pairs)
