"""Card, instalment and bureau-balance blocks maintained as streams.

Rows may arrive in any batching and order, late and repeated; the result
after all rows have arrived equals the batch block over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions import numeric_columns, string_columns
from dossier.functions.sql_text import ident, number, recency_weight, text
from dossier.plans.credit_schema import (
    APPLICANTS,
    BUREAU_BALANCE,
    BUREAU_ID,
    CARDS,
    ID_COLUMNS,
    INSTALMENTS,
    KEY,
    MONTH,
    PREV_ID,
)
from dossier.plans.history_features import latest_struct_sql
from dossier.session import new_run_path
from dossier.sources.tables import read_table, table_path
from dossier.streaming.incremental import current_state, run_keyed_aggregation, stream_source


def table_stream_path(root: str, table: str) -> str:
    """A file-stream path that names exactly one stored table."""
    path = table_path(root, table)
    folder, name = path.rsplit("/", 1)
    return f"{folder}/{{{name}}}"


def _run_dir(spark: SparkSession, root: str, name: str) -> str:
    """A new folder; to resume a stream, pass the folder of its run as ``out``."""
    return new_run_path(spark, root, f"streams_{name}")


def card_stream_aggregates(numeric: list[str], strings: list[str]) -> list:
    """Mergeable state of the card block: per column the weighted sums and the
    count of unusable rows, the newest-row struct and the row count."""
    w = recency_weight(MONTH)
    exprs = []
    for i, c in enumerate(numeric):
        x = number(c)
        exprs += [F.expr(f"sum({x} * {w}) AS n{i}"), F.expr(f"sum({w}) AS d{i}"),
                  F.expr(f"count_if({x} IS NULL OR {w} IS NULL) AS u{i}")]
    order = [f"-{ident(MONTH)}", ident(PREV_ID)]
    for s in strings:
        order += [f"isnull({ident(s)})", ident(s)]
    values = {s: text(s) for s in strings}
    exprs.append(F.expr(f"{latest_struct_sql(ident(MONTH), order, values)} AS latest"))
    exprs.append(F.expr("count(1) AS rows"))
    return exprs


def stream_card_features(spark: SparkSession, root: str, source: str | None = None,
                         files_per_batch: int | None = None, out: str | None = None) -> DataFrame:
    """The card block of every training applicant, maintained from a stream of
    card months; ``source`` defaults to the stored card table."""
    cards = read_table(spark, root, CARDS)
    numeric = numeric_columns(cards, exclude=list(ID_COLUMNS))
    strings = string_columns(cards)
    out = out or _run_dir(spark, root, "cards")
    stream = stream_source(spark, source or table_stream_path(root, CARDS), cards.schema,
                           files_per_batch)
    updates = run_keyed_aggregation(stream, KEY, card_stream_aggregates(numeric, strings), out)
    state_schema = cards.where("false").groupBy(KEY).agg(
        *card_stream_aggregates(numeric, strings)).schema
    state = current_state(spark, updates, KEY, state_schema)
    exprs = [ident(KEY)]
    for i, c in enumerate(numeric):
        exprs.append(f"CASE WHEN u{i} = 0 THEN try_divide(n{i}, d{i}) END AS {ident(c)}")
    for s in strings:
        exprs.append(f"latest.{ident(s)} AS {ident(s + '_CCAVG')}")
    exprs.append(f"rows AS {ident(KEY + '_CNT_CRED_CARD')}")
    block = state.selectExpr(*exprs)
    applicants = read_table(spark, root, APPLICANTS).select(KEY)
    return applicants.join(block, KEY, "left")


def stream_instalment_features(spark: SparkSession, root: str, source: str | None = None,
                               files_per_batch: int | None = None,
                               out: str | None = None) -> DataFrame:
    """Instalment means and row counts of every training applicant, maintained
    from a stream of payment records."""
    inst = read_table(spark, root, INSTALMENTS)
    numeric = numeric_columns(inst, exclude=list(ID_COLUMNS))
    aggs = []
    for i, c in enumerate(numeric):
        aggs += [F.expr(f"sum({number(c)}) AS s{i}"), F.expr(f"count({number(c)}) AS c{i}")]
    aggs.append(F.expr("count(1) AS rows"))
    out = out or _run_dir(spark, root, "instalments")
    stream = stream_source(spark, source or table_stream_path(root, INSTALMENTS), inst.schema,
                           files_per_batch)
    updates = run_keyed_aggregation(stream, KEY, aggs, out)
    state_schema = inst.select(KEY, *numeric).where("false").groupBy(KEY).agg(*aggs).schema
    state = current_state(spark, updates, KEY, state_schema)
    exprs = [ident(KEY)] + [f"try_divide(s{i}, c{i}) AS {ident(c)}" for i, c in enumerate(numeric)]
    exprs.append(f"rows AS {ident(KEY + '_CNT_INSTALL')}")
    block = state.selectExpr(*exprs)
    applicants = read_table(spark, root, APPLICANTS).select(KEY)
    return applicants.join(block, KEY, "left")


def stream_bureau_latest(spark: SparkSession, root: str, source: str | None = None,
                         files_per_batch: int | None = None, out: str | None = None) -> DataFrame:
    """The newest month and status of every bureau credit, maintained from a
    stream of monthly rows arriving out of order."""
    balance = read_table(spark, root, BUREAU_BALANCE)
    order = [f"-{ident(MONTH)}", ident("STATUS")]
    values = {MONTH: ident(MONTH), "STATUS": ident("STATUS")}
    aggs = [F.expr(f"{latest_struct_sql(ident(MONTH), order, values)} AS latest")]
    out = out or _run_dir(spark, root, "bureau_balance")
    stream = stream_source(spark, source or table_stream_path(root, BUREAU_BALANCE),
                           balance.schema, files_per_batch)
    updates = run_keyed_aggregation(stream, BUREAU_ID, aggs, out)
    state_schema = balance.where("false").groupBy(BUREAU_ID).agg(*aggs).schema
    state = current_state(spark, updates, BUREAU_ID, state_schema)
    return state.where(F.col("latest").isNotNull()).selectExpr(
        ident(BUREAU_ID), f"latest.{ident(MONTH)} AS {ident(MONTH)}",
        "latest.STATUS AS STATUS")
