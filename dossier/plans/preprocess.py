"""Make the wide feature table model-ready, fitting all state on the training split.

Fitting learns three small tables from training rows only:

* ``vocabulary`` - label-encoding codes of every categorical feature (text
                   columns and the declared integer categories);
* ``catalog``    - the kept features, their role and 0-based position (numeric
                   features more than 80 % missing are pruned; categorical
                   codes never are);
* ``scaling``    - mean and population deviation of each continuous feature,
                   taken after the zero fill.

Applying the state is one projection, with a hash lookup for each category and no
join; rows outside the training split never influence it, and applicants
who arrive later get exactly the same layout (unseen values code to -1).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions import numeric_columns, string_columns
from dossier.functions.sql_text import ident
from dossier.operators.encoding import fit_scaling, fit_vocabulary, index_categories
from dossier.plans.credit_schema import (
    BUREAU_ID,
    DECLARED_CATEGORICALS,
    KEY,
    LABEL,
    PREV_ID,
)

CONTINUOUS = "continuous"
CATEGORICAL = "categorical"


@dataclass
class PreprocessState:
    """Fitted preprocessing state: three small tables."""

    vocabulary: DataFrame
    catalog: DataFrame
    scaling: DataFrame

    def save(self, path: str) -> None:
        for name in ("vocabulary", "catalog", "scaling"):
            getattr(self, name).coalesce(1).write.mode("overwrite").parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PreprocessState":
        return cls(*(spark.read.parquet(f"{path}/{n}") for n in ("vocabulary", "catalog", "scaling")))


# Not features: ids, the label, the split, and the unnamed index column that
# text files written with a row index carry.
NON_FEATURES = (KEY, LABEL, PREV_ID, BUREAU_ID, "SPLIT", "BUCKET", "Unnamed: 0")


def feature_columns(features: DataFrame, drop: tuple[str, ...] = NON_FEATURES) -> list[str]:
    """Candidate feature columns: everything but ids, label, split and index."""
    return [c for c in features.columns if c not in drop]


def normalized_names(columns: list[str]) -> dict[str, str]:
    """Feature names with spaces replaced by underscores; two columns that
    would end up with one name raise instead of silently merging."""
    out: dict[str, str] = {}
    seen: dict[str, str] = {}
    for c in columns:
        n = c.replace(" ", "_")
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {c!r} both normalise to {n!r}")
        seen[n] = c
        out[c] = n
    return out


def fit_preprocessing(features: DataFrame, threshold: float = 0.8,
                      declared: tuple[str, ...] = DECLARED_CATEGORICALS,
                      split_col: str = "SPLIT", train_value: str = "train") -> PreprocessState:
    """Fit vocabulary, catalog and scaling statistics on the training split."""
    spark = features.sparkSession
    train = features.where(F.col(split_col) == train_value)
    candidates = feature_columns(features)
    categorical_cols = [c for c in candidates
                        if c in set(string_columns(features)) or c in set(declared)]
    vocab = fit_vocabulary(train, categorical_cols)
    categorical = set(categorical_cols)
    numeric = [c for c in numeric_columns(features) if c in candidates and c not in categorical]
    # One pass gives both what is missing and the scaling of the rest.
    measured = fit_scaling(train, numeric, fill=0.0, null_ratio=True).checkpoint()
    too_sparse = F.col("NULL_RATIO") > F.lit(threshold)
    sparse = {r["FEATURE"] for r in measured.where(too_sparse).collect()}
    kept = [c for c in candidates if c in categorical or (c in numeric and c not in sparse)]
    scaling = measured.where(~too_sparse).drop("NULL_RATIO")
    names = normalized_names(kept)
    rows = [(c, names[c], i, CATEGORICAL if c in categorical else CONTINUOUS)
            for i, c in enumerate(kept)]
    catalog = spark.createDataFrame(rows, "SOURCE string, FEATURE string, COLUMN_INDEX int, "
                                          "ROLE string")
    return PreprocessState(vocab, catalog, scaling)


def apply_preprocessing(features: DataFrame, state: PreprocessState,
                        keep: tuple[str, ...] = (KEY, LABEL, "SPLIT")) -> DataFrame:
    """Model-ready rows: kept features in catalog order, text coded (-1 when
    unseen), missing values zero-filled, continuous features z-scored."""
    catalog = state.catalog.orderBy("COLUMN_INDEX").collect()
    stats = {r["FEATURE"]: (r["MEAN"], r["STD"]) for r in state.scaling.collect()}
    texts = [r["SOURCE"] for r in catalog if r["ROLE"] == CATEGORICAL]
    coded = index_categories(features, state.vocabulary, texts)
    exprs = [ident(c) for c in keep if c in features.columns]
    for r in catalog:
        src, out = ident(r["SOURCE"]), ident(r["FEATURE"])
        if r["ROLE"] == CATEGORICAL:
            exprs.append(f"CAST({src} AS INT) AS {out}")
            continue
        mean, std = stats[r["SOURCE"]]
        x = f"coalesce(nanvl(CAST({src} AS DOUBLE), CAST(NULL AS DOUBLE)), 0.0D)"
        if not std or mean is None:
            exprs.append(f"0.0D AS {out}")
        else:
            exprs.append(f"({x} - {float(mean)!r}D) / {float(std)!r}D AS {out}")
    return coded.selectExpr(*exprs)
