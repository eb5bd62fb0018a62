"""Run one job over a folder of tables and write its result as Parquet.

    python -m dossier build_applicant_features /data/credit /out/features

The session must name shared storage in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from dossier.plans import (
    application_update,
    archives,
    blocks,
    cross_validation,
    drift,
    evaluation,
    export,
    history_features,
    importance,
    ingest,
    join_shapes,
    model_inputs,
    quality,
    repayment,
    rescoring,
    score_bands,
    training,
)
from dossier.streaming import history_streams

_MODULES = (history_features, blocks, quality, model_inputs, evaluation, training, ingest,
            export, application_update, drift, importance, join_shapes, score_bands, archives,
            repayment, rescoring, cross_validation, history_streams)


def _job(name: str):
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m dossier", description=__doc__)
    parser.add_argument("job", help="job name, for example build_applicant_features")
    parser.add_argument("root", help="folder holding <table>.parquet")
    parser.add_argument("out", help="where the job's result is written as Parquet")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"dossier-{args.job}").getOrCreate()
    _job(args.job)(spark, args.root).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
