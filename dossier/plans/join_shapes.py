"""The size of the feature table after each join of its build."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.plans.credit_schema import APPLICANTS, KEY
from dossier.plans.history_features import block_tables, load_tables, plan_blocks, ratio_names
from dossier.sources.tables import read_table

# The blocks that each stage after the first joins on, in the original's order.
STAGES = (("b01", "b02"), ("b03",), ("b04", "b05"), ("b06",), ("b07",), ("b08", "b09"), ("b10",),
          ("b11", "b12", "b13", "b14"))


def stage_shapes(base: DataFrame, stages: Sequence[Sequence[tuple[DataFrame, int]]], key: str,
                 columns: int) -> DataFrame:
    """Rows, distinct keys and columns of ``base`` and after each stage of left joins.

    A stage is a list of tables to join by ``key``, each with the number of columns that it
    adds; ``columns`` is how many there are at first.  The growing table is measured with
    its key alone, which is all that its size depends on, and each stage goes on from
    the stored rows of the one before.
    """
    rows, shapes = base.select(key), []
    for number, stage in enumerate([(), *stages], 1):
        for table, added in stage:
            rows, columns = rows.join(table.select(key), key, "left"), columns + added
        rows = rows.checkpoint()
        shapes.append(rows.agg(F.count(F.lit(1)).alias("N_ROWS"), F.count_distinct(key).alias("N_APPLICANTS"))
                      .select(F.lit(number).alias("STAGE"), "N_ROWS", "N_APPLICANTS",
                              F.lit(columns).alias("N_COLUMNS")))
    return reduce(DataFrame.union, shapes)


def join_stage_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Shapes of the original feature layout, from the applicants with their ratios on."""
    applicants, tables = read_table(spark, root, APPLICANTS), load_tables(spark, root)
    blocks = {b.name: b for b in plan_blocks(tables, compat=True)}
    stages = [[(table, sum(len(b.bases) for b in own))
               for own, table in block_tables([blocks[n] for n in names], tables, compat=True)]
              for names in STAGES]
    return stage_shapes(applicants, stages, KEY, len(applicants.columns) + len(ratio_names(True)))


JOIN_STAGE_SHAPES_SQL = """
SELECT CAST(i AS INTEGER) AS STAGE, N_ROWS, N_APPLICANTS,
  CAST([125, 147, 163, 185, 198, 200, 205, 212, 216][i] AS INTEGER) AS N_COLUMNS
FROM range(1, 10) AS stages(i),
  (SELECT count(*) AS N_ROWS, count(DISTINCT SK_ID_CURR) AS N_APPLICANTS FROM application_train)
"""
