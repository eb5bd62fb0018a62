"""Collapse the six history tables into one wide row per applicant.

The feature table is the applicant row, three loan ratios and fourteen
aggregate blocks.  Blocks are planned in a fixed order, because order decides
names: a block column whose name is already taken gets that block's suffix.

Execution is fused per child table: the numeric blocks over one table are a
single ``groupBy(SK_ID_CURR).agg(...)`` (one scan, one partial aggregation, one
shuffle), and each aggregate is attached by one left join.  All aggregated sides
come out hash-partitioned on the applicant id, so the joins share one
partitioning and only the applicant table is shuffled to meet them.

``compat=True`` reproduces the original layout: averaged ids are kept as
features, previous-application modes are written as their label codes in text
form, and bureau balances are looked up on each applicant's *mean* bureau id.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions import numeric_columns, safe_ratio, string_columns
from dossier.functions.sql_text import ident, text
from dossier.operators.aggregates import (
    categorical_modes,
    count_and_sum,
    numeric_means,
    recency_weighted_means,
    row_count,
)
from dossier.operators.encoding import apply_vocabulary, fit_vocabulary
from dossier.operators.joins import collision_names
from dossier.operators.latest import latest_per_key
from dossier.plans.credit_schema import (
    APPLICANTS,
    BUREAU,
    BUREAU_BALANCE,
    BUREAU_ID,
    CARDS,
    HISTORY_TABLES,
    ID_COLUMNS,
    INSTALMENTS,
    KEY,
    MONTH,
    NOT_IN_ORIGINAL_LAYOUT,
    ORIGINAL_POSITIONS,
    POS_CASH,
    POS_WEIGHTED_COLUMNS,
    PREV_ID,
    PREVIOUS,
    SCORING_APPLICANTS,
)
from dossier.sources.tables import read_table

NO_HISTORY = "NO_HISTORY"

# Blocks that pick the newest row per applicant, and those that count text values.
_LATEST_BLOCKS = {"b05", "b07", "b09"}
_MODE_BLOCKS = {"b03"}


@dataclass
class Block:
    """One aggregate block: its child table, base names, expression factory and suffix.

    Names are planned for every block, but expressions are only built for the
    blocks a job uses.  ``make`` receives the aggregate column names to use;
    a latest-row block makes one struct column whose fields are the outputs.
    """

    name: str
    child: str
    bases: list[str]
    make: Callable[[list[str]], list[Column]]
    suffix: str = ""
    fill: str | None = None
    fixed_names: bool = False
    struct_output: bool = False
    final: dict[str, str] = field(default_factory=dict)

    def alias(self, base: str) -> str:
        return f"{self.name}__{base}"

    @property
    def struct_name(self) -> str:
        return f"{self.name}__latest"

    def agg_exprs(self) -> list[Column]:
        if self.struct_output:
            return self.make([self.struct_name])
        return self.make([self.alias(b) for b in self.bases])

    def output_sql(self, base: str) -> str:
        if self.struct_output:
            return f"{ident(self.struct_name)}.{ident(base)}"
        return ident(self.alias(base))


def ratio_columns(compat: bool = False) -> dict[str, Column]:
    """Credit/income, annuity/income and credit/annuity; null, never infinite,
    on a missing operand or a zero divisor."""
    length = "ANNUITY LENGTH" if compat else "ANNUITY_LENGTH"
    return {
        "LOAN_INCOME_RATIO": safe_ratio("AMT_CREDIT", "AMT_INCOME_TOTAL"),
        "ANNUITY_INCOME_RATIO": safe_ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
        length: safe_ratio("AMT_CREDIT", "AMT_ANNUITY"),
    }


def ratio_names(compat: bool = False) -> list[str]:
    return ["LOAN_INCOME_RATIO", "ANNUITY_INCOME_RATIO",
            "ANNUITY LENGTH" if compat else "ANNUITY_LENGTH"]


def _averaged(df: DataFrame, compat: bool) -> list[str]:
    skip = [KEY] if compat else list(ID_COLUMNS)
    return numeric_columns(df, exclude=skip)


def _same(cols: list[str]) -> dict[str, str]:
    return {c: c for c in cols}


def plan_blocks(tables: Mapping[str, DataFrame], compat: bool = False,
                weighted_nulls: str = "propagate") -> list[Block]:
    """The fourteen blocks in their fixed order, built from the tables' schemas.

    ``weighted_nulls`` is the missing-value rule of the recency-weighted means.
    """
    prev, cards, bureau = tables[PREVIOUS], tables[CARDS], tables[BUREAU]
    pos, inst = tables[POS_CASH], tables[INSTALMENTS]

    count_names = (["PREV APP COUNT", "TOTAL PREV LOAN AMT"] if compat
                   else ["PREV_APP_COUNT", "TOTAL_PREV_LOAN_AMT"])
    prev_means = _averaged(prev, compat)
    prev_strings = string_columns(prev)
    card_means = _averaged(cards, compat)
    card_strings = string_columns(cards)
    bureau_means = _averaged(bureau, compat)
    pos_strings = string_columns(pos)
    inst_means = _averaged(inst, compat)
    pos_weighted = list(POS_WEIGHTED_COLUMNS)

    def named(cols: list[str], build):
        return lambda names: build(dict(zip(names, cols)))

    def latest(strings: list[str]):
        def make(names: list[str]) -> list[Column]:
            order = [f"-{ident(MONTH)}", ident(PREV_ID)]
            for c in strings:
                order += [f"isnull({ident(c)})", ident(c)]
            values = {c: text(c) for c in strings}
            return [F.expr(f"{latest_struct_sql(ident(MONTH), order, values)} AS {ident(names[0])}")]
        return make

    def bureau_latest(names: list[str]) -> list[Column]:
        order = ["-`_bb_month`", ident(BUREAU_ID), "`_bb_status`"]
        values = {MONTH: "`_bb_month`", "STATUS": "`_bb_status`"}
        return [F.expr(f"{latest_struct_sql('`_bb_month`', order, values)} AS {ident(names[0])}")]

    def counts(names: list[str]) -> list[Column]:
        return [row_count(names[0])]

    return [
        Block("b01", PREVIOUS, count_names,
              lambda names: count_and_sum("AMT_CREDIT", names[0], names[1])),
        Block("b02", PREVIOUS, prev_means, named(prev_means, numeric_means), "_PAVG"),
        Block("b03", PREVIOUS, prev_strings, named(prev_strings, categorical_modes),
              "_BAVG", fill=None if compat else NO_HISTORY),
        Block("b04", CARDS, card_means,
              named(card_means, lambda m: recency_weighted_means(MONTH, m, weighted_nulls)),
              "_CCAVG"),
        Block("b05", CARDS, card_strings, latest(card_strings), "_CCAVG", struct_output=True),
        Block("b06", BUREAU, bureau_means, named(bureau_means, numeric_means), "_BAVG"),
        Block("b07", BUREAU, [MONTH, "STATUS"], bureau_latest, "_B_B",
              struct_output=not compat),
        Block("b08", POS_CASH, pos_weighted,
              named(pos_weighted, lambda m: recency_weighted_means(MONTH, m, weighted_nulls)),
              "_CAVG"),
        Block("b09", POS_CASH, pos_strings, latest(pos_strings), "_CAVG", struct_output=True),
        Block("b10", INSTALMENTS, inst_means, named(inst_means, numeric_means), "_IAVG"),
        Block("b11", BUREAU, [f"{KEY}_CNT_BUREAU"], counts, fixed_names=True),
        Block("b12", CARDS, [f"{KEY}_CNT_CRED_CARD"], counts, fixed_names=True),
        Block("b13", POS_CASH, [f"{KEY}_CNT_POS_CASH"], counts, fixed_names=True),
        Block("b14", INSTALMENTS, [f"{KEY}_CNT_INSTALL"], counts, fixed_names=True),
    ]


def plan_names(applicant_columns: list[str], blocks: list[Block], compat: bool = False) -> list[str]:
    """Fill in each block's final names by the collision rule, in block order.

    Returns every output column name in order.  Collisions are judged against
    everything planned before, including columns later dropped.
    """
    names = list(applicant_columns) + ratio_names(compat)
    for b in blocks:
        if b.fixed_names:
            b.final = {base: base for base in b.bases}
        else:
            b.final = collision_names(names, b.bases, KEY, b.suffix)
        names += list(b.final.values())
    return names


def _bureau_with_latest_balance(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Bureau rows carrying their credit's newest monthly (month, status).

    Balances are first reduced to one row per credit, then joined by the
    credit id, so an applicant's newest status is the ``min`` over its
    credits of ``(-month, credit id, status)``: the two-hop rule through the
    applicant's own credits.
    """
    per_credit = latest_per_key(balance, BUREAU_ID, MONTH, ["STATUS"])
    per_credit = per_credit.select(F.col(BUREAU_ID).alias("_bb_id"),
                                   F.col(MONTH).alias("_bb_month"),
                                   F.col("STATUS").alias("_bb_status"))
    return bureau.join(per_credit, bureau[BUREAU_ID] == per_credit["_bb_id"], "left")


def latest_struct_sql(time: str, order: list[str], values: dict[str, str]) -> str:
    """SQL of a partial-aggregable "newest row" pick: the minimum over rows
    with a non-null ``time`` of a struct of order keys followed by values."""
    fields = [f"'_o{i}', {o}" for i, o in enumerate(order)]
    fields += [f"'{k}', {v}" for k, v in values.items()]
    return f"min(CASE WHEN {time} IS NOT NULL THEN named_struct({', '.join(fields)}) END)"


def mean_id_bureau_latest(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Original bureau-balance lookup: each applicant's bureau credit ids are
    averaged and the newest month of the credit whose id equals that mean
    exactly is taken (ties to the smallest status), even when that credit
    belongs to someone else.  No exact match gives no row."""
    mean_id = (bureau.where(F.col(KEY).isNotNull()).groupBy(KEY)
               .agg(F.avg(F.col(BUREAU_ID).cast("double")).alias("_mean_id")))
    per_credit = latest_per_key(balance, BUREAU_ID, MONTH, ["STATUS"])
    per_credit = per_credit.withColumn("_id", F.col(BUREAU_ID).cast("double"))
    return (mean_id.join(per_credit, mean_id["_mean_id"] == per_credit["_id"], "inner")
            .select(KEY, F.col(MONTH), F.col("STATUS")))


def _mode_codes(prev: DataFrame, modes: DataFrame, block: Block) -> DataFrame:
    """Replace each mode by the decimal text of its label code, the codes
    being fitted over all previous applications."""
    columns = {block.alias(base): base for base in block.bases}
    vocab = fit_vocabulary(prev, _same(block.bases))
    coded = apply_vocabulary(modes, vocab, columns, unseen=None)
    return coded.withColumns({c: F.col(c).cast("string") for c in columns})


def history_of(applicants: DataFrame, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The history rows of ``applicants`` only, for jobs on few of all applicants."""
    people = applicants.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    own = {name: child.join(people, KEY, "left_semi") for name, child in tables.items()
           if name != BUREAU_BALANCE}
    credits = own[BUREAU].select(BUREAU_ID).distinct()
    return own | {BUREAU_BALANCE: tables[BUREAU_BALANCE].join(credits, BUREAU_ID, "left_semi")}


def block_tables(blocks: list[Block], tables: Mapping[str, DataFrame],
                 compat: bool = False) -> list[tuple[list[Block], DataFrame]]:
    """The aggregated history of ``blocks``, one row per applicant with any.

    Blocks over one child table share one aggregation.  Latest-row blocks (a struct
    minimum, which needs a sort-based aggregate) and modes (a map of counts per
    applicant) are exceptions: each runs over a narrow projection of its own, so
    that the wide numeric aggregates stay on the hash path.  All come out
    partitioned by the applicant id.
    """
    groups: dict[tuple, list[Block]] = {}
    for b in blocks:
        groups.setdefault((b.child, b.name in _LATEST_BLOCKS, b.name in _MODE_BLOCKS), []).append(b)
    out = []
    for (child_name, is_latest, is_mode), bs in groups.items():
        child = tables[child_name]
        if child_name == BUREAU and is_latest:
            if compat:
                lookup = mean_id_bureau_latest(child, tables[BUREAU_BALANCE])
                out.append((bs, lookup.select(KEY, *[F.col(base).alias(bs[0].alias(base))
                                                     for base in bs[0].bases])))
                continue
            child = _bureau_with_latest_balance(child, tables[BUREAU_BALANCE])
        exprs = [e for b in bs for e in b.agg_exprs()]
        agg = child.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*exprs)
        if compat and is_mode:
            agg = _mode_codes(tables[PREVIOUS], agg, bs[0])
        out.append((bs, agg))
    return out


def build_features(applicants: DataFrame, tables: Mapping[str, DataFrame],
                   compat: bool = False, only: set[str] | None = None,
                   with_applicant_columns: bool = True,
                   weighted_nulls: str = "propagate") -> DataFrame:
    """One row per applicant: applicant columns, ratios and the history blocks.

    ``only`` restricts the output to the named blocks (``b01`` ... ``b14``,
    ``ratios``); names are planned over all blocks either way, so a block's
    columns are named as in the full table.

    Each side of a join keeps its columns in one struct, so that every join copies it
    whole and not value by value.
    """
    blocks = plan_blocks(tables, compat, weighted_nulls)
    plan_names(applicants.columns, blocks, compat)
    blocks_used = [b for b in blocks if only is None or b.name in only]
    ratios = ratio_columns(compat) if only is None or "ratios" in only else {}

    base_cols = list(applicants.columns) if with_applicant_columns else [KEY]
    own = F.struct(*base_cols, *[v.alias(k) for k, v in ratios.items()])
    out, side = applicants.select(KEY, own.alias("_own")), {}
    for i, (members, block) in enumerate(block_tables(blocks_used, tables, compat)):
        side |= {b.name: f"_side{i}" for b in members}
        out = out.join(block.select(KEY, F.struct(*[c for c in block.columns if c != KEY]).alias(f"_side{i}")),
                       KEY, "left")

    select = [f"_own.{ident(c)} AS {ident(c)}" for c in [*base_cols, *ratios]]
    for b in blocks_used:
        for base in b.bases:
            c = f"{side[b.name]}.{b.output_sql(base)}"
            if b.fill is not None:
                c = f"coalesce({c}, '{b.fill}')"
            select.append(f"{c} AS {ident(b.final[base])}")
    return out.selectExpr(*select)


def load_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six history tables under ``root``."""
    return {t: read_table(spark, root, t) for t in HISTORY_TABLES}


def applicant_features(spark: SparkSession, root: str, applicants: str = APPLICANTS,
                       compat: bool = False) -> DataFrame:
    """The wide feature table for the applicants of table ``applicants``."""
    people, tables = read_table(spark, root, applicants), load_tables(spark, root)
    if applicants == SCORING_APPLICANTS:  # a small part of all who have a history
        tables = history_of(people, tables)
    return build_features(people, tables, compat)


def feature_block(spark: SparkSession, root: str, blocks: set[str],
                  applicants: str = APPLICANTS, compat: bool = False,
                  weighted_nulls: str = "propagate") -> DataFrame:
    """Key plus the columns of the named blocks, one row per applicant."""
    return build_features(read_table(spark, root, applicants), load_tables(spark, root), compat,
                          only=blocks, with_applicant_columns=False,
                          weighted_nulls=weighted_nulls)


def build_applicant_features(spark: SparkSession, root: str) -> DataFrame:
    """Wide feature table of the training applicants: applicant columns,
    ratios and the fourteen history blocks, one row per applicant."""
    return applicant_features(spark, root, APPLICANTS)


def original_layout(columns: list[str]) -> list[str]:
    """The features among ``columns`` at their places in the original layout."""
    kept = [c for c in columns if c not in NOT_IN_ORIGINAL_LAYOUT]
    placed = {ORIGINAL_POSITIONS[c]: c for c in kept if c in ORIGINAL_POSITIONS}
    others = iter([c for c in kept if c not in ORIGINAL_POSITIONS])
    return [placed[i] if i in placed else next(others) for i in range(len(kept))]


def build_applicant_features_compat(spark: SparkSession, root: str) -> DataFrame:
    """The original 200-column feature layout, one row per training applicant:
    averaged ids kept, modes as coded text and the bureau-balance lookup on the
    mean bureau id.  Names have underscores for spaces."""
    wide = applicant_features(spark, root, APPLICANTS, compat=True)
    return wide.selectExpr(*[f"{ident(c)} AS {ident(c.replace(' ', '_'))}"
                             for c in original_layout(wide.columns)])


def build_scoring_features(spark: SparkSession, root: str) -> DataFrame:
    """The same wide features for the applicants awaiting a score."""
    return applicant_features(spark, root, SCORING_APPLICANTS)
