"""Scores of applicants awaiting a decision: kept up to date, and explained."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions.sql_text import category, ident
from dossier.operators.model import load_model
from dossier.operators.network import exchanged_scores, network_inputs
from dossier.plans.application_update import changed_applications, latest_applications, updated_applications
from dossier.plans.credit_schema import KEY, PREVIOUS, SCORING_APPLICANTS
from dossier.plans.history_features import build_features, history_of, load_tables
from dossier.plans.preprocess import CATEGORICAL, PreprocessState, apply_preprocessing
from dossier.plans.training import PRODUCTION, category_widths, fitted_run, score_prepared, scoring_rows
from dossier.session import new_run_path
from dossier.sources.tables import read_table

REASONS = 3


def score_applicants(people: DataFrame, tables: Mapping[str, DataFrame], model: str) -> DataFrame:
    """Score of each of ``people`` by the model and preprocessing state saved in folder ``model``."""
    features = build_features(people, history_of(people, tables))
    state = PreprocessState.load(people.sparkSession, f"{model}/state")
    return score_prepared(people.sparkSession, model, apply_preprocessing(features, state)).select(KEY, "SCORE")


def rescore(people: DataFrame, tables: Mapping[str, DataFrame], update: DataFrame, scores: DataFrame,
            model: str) -> DataFrame:
    """Bring the stored ``scores`` of ``people`` up to date with later previous applications.

    Only applicants with a new, changed or moved application are scored again, from all
    of their history.  The others keep their score.
    """
    new = latest_applications(update, tables[PREVIOUS].columns)
    changed = changed_applications(tables[PREVIOUS], new).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("CHANGED_APPLICATIONS")).checkpoint()
    current = {**tables, PREVIOUS: updated_applications(tables[PREVIOUS], new)}
    fresh = score_applicants(people.join(changed, KEY, "left_semi"), current, model)
    return scores.join(fresh.withColumnRenamed("SCORE", "_fresh"), KEY, "left").join(changed, KEY, "left").select(
        KEY, F.col("SCORE").alias("SCORE_BEFORE"), F.coalesce("_fresh", "SCORE").alias("SCORE_AFTER"),
        F.coalesce("CHANGED_APPLICATIONS", F.lit(0)).alias("CHANGED_APPLICATIONS"))


def rescore_after_update(spark: SparkSession, root: str) -> DataFrame:
    """Scores before and after the later extract of previous applications.

    Uses the latest model fitted for the tables under ``root``, unchanged.
    """
    model = fitted_run(spark, root, "default", PRODUCTION, reuse=True)
    people, tables = read_table(spark, root, SCORING_APPLICANTS), load_tables(spark, root)
    out = new_run_path(spark, root, "rescoring")
    score_applicants(people, tables, model).write.parquet(f"{out}/before")
    rescore(people, tables, read_table(spark, root, "previous_application_update"),
            spark.read.parquet(f"{out}/before"), model).write.parquet(f"{out}/after")
    return spark.read.parquet(f"{out}/after")


def typical_values(train: DataFrame, state: PreprocessState) -> dict[str, float]:
    """The typical model-ready value of each feature: the mean, or for categories the code of
    the most frequent value.  ``train`` has the raw features of the training split."""
    catalog = state.catalog.orderBy("COLUMN_INDEX").collect()
    kinds = dict(train.dtypes)
    categories = [r for r in catalog if r["ROLE"] == CATEGORICAL]
    # Equally frequent numbers are ordered as numbers, not as their texts.
    order = {r["SOURCE"]: "NULL" if kinds[r["SOURCE"]] == "string" else ident(r["SOURCE"]) for r in categories}
    modes = train.selectExpr(*[f"mode(struct({order[r['SOURCE']]}, {category(r['SOURCE'])} AS v), true).v "
                               f"AS c{i}" for i, r in enumerate(categories)]).first() if categories else []
    frequent = state.vocabulary.sparkSession.createDataFrame(
        [(r["SOURCE"], v) for r, v in zip(categories, modes)], "FEATURE string, VALUE string")
    codes = {r["FEATURE"]: r["CODE"] for r in state.vocabulary.join(frequent, ["FEATURE", "VALUE"]).collect()}
    # Scaled features have their mean at 0.
    return {r["FEATURE"]: codes[r["SOURCE"]] if r["ROLE"] == CATEGORICAL else 0.0 for r in catalog}


def _numbered(ranked: DataFrame) -> DataFrame:
    """One row for each reason in ``top``, numbered from 1."""
    return ranked.select(KEY, "SCORE", F.posexplode("top").alias("place", "reason")).select(
        KEY, (F.col("place") + 1).alias("REASON"), F.col("reason.feature").alias("FEATURE"),
        (-F.col("reason.loss")).alias("EFFECT"), "SCORE")


def score_reasons(prepared: DataFrame, typical: Mapping[str, float], names: Mapping[str, str], score,
                  reasons: int = REASONS) -> DataFrame:
    """The features that raise each applicant's score most.

    A feature's effect is the score minus that with only this feature at its ``typical``
    value.  ``score`` adds ``SCORE`` to model-ready rows, and ``names`` gives the reported
    names.  Only effects above 0 count; equal ones are ordered by name.

    Each row is repeated for those of its features that aren't typical, in its own task,
    and only the scores are shuffled.
    """
    features = list(typical)
    other = [f"CASE WHEN {ident(f)} <> {typical[f]!r} THEN {i} END" for i, f in enumerate(features)]
    variants = prepared.selectExpr("*", f"explode(array_compact(array(-1, {', '.join(other)}))) AS _changed")
    changed = variants.selectExpr(KEY, "_changed", *[
        f"CASE WHEN _changed = {i} THEN {typical[f]!r} ELSE {ident(f)} END AS {ident(f)}"
        for i, f in enumerate(features)])
    scored = score(changed).select(KEY, "_changed", "SCORE")
    reported = F.array(*[F.lit(names[f]) for f in features])
    by_applicant = scored.groupBy(KEY).agg(
        F.max(F.when(F.col("_changed") == -1, F.col("SCORE"))).alias("SCORE"),
        F.collect_list(F.when(F.col("_changed") >= 0, F.struct("_changed", F.col("SCORE").alias("s")))).alias("all"))
    ranked = by_applicant.withColumn("names", reported).selectExpr(KEY, "SCORE", f"""slice(array_sort(filter(
        transform(all, v -> struct(v.s - SCORE AS loss, names[v._changed] AS feature)), v -> v.loss < 0)),
        1, {reasons}) AS top""")
    return _numbered(ranked)


def network_reasons(prepared: DataFrame, typical: Mapping[str, float], names: Mapping[str, str],
                    state: PreprocessState, model: str, reasons: int = REASONS) -> DataFrame:
    """``score_reasons`` for the network saved in folder ``model``.

    All scores of an applicant come from one row, which is neither repeated nor shuffled;
    only its first reasons are.
    """
    continuous, widths = category_widths(state)
    network = load_model(f"{model}/model").stages[-1]
    places, start = [], len(continuous)
    for c, k in widths.items():
        places.append(start + int(typical[c]))
        start += k
    scored = exchanged_scores(
        network_inputs(prepared, continuous, widths, KEY, number="double"), network.getLayers(),
        network.weights.toArray(), [typical[c] for c in continuous], places, KEY)
    reported = F.array(*[F.lit(names[f]) for f in [*continuous, *widths]])
    first = scored.withColumn("names", reported).selectExpr(KEY, "SCORE", f"""slice(array_sort(filter(
        transform(OTHERS, (s, i) -> struct(s - SCORE AS loss, names[i] AS feature)), v -> v.loss < 0)),
        1, {reasons}) AS top""")
    ranked = first.groupBy(KEY).agg(F.max("SCORE").alias("SCORE"), F.expr(
        f"slice(array_sort(flatten(collect_list(top))), 1, {reasons})").alias("top"))
    return _numbered(ranked)


def explain_new_scores(spark: SparkSession, root: str) -> DataFrame:
    """The three features that raise the score of each applicant awaiting a decision most.

    Uses the latest model fitted for the tables under ``root``.
    """
    model = fitted_run(spark, root, "default", PRODUCTION, reuse=True)
    state = PreprocessState.load(spark, f"{model}/state")
    typical = typical_values(spark.read.parquet(f"{model}/features").where("SPLIT = 'train'"), state)
    names = {r["FEATURE"]: r["SOURCE"] for r in state.catalog.collect()}
    path = f"{new_run_path(spark, root, 'reasons')}/rows"
    scoring_rows(spark, root, model).write.parquet(path)
    return network_reasons(spark.read.parquet(path), typical, names, state, model)
