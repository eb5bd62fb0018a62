"""Where jobs keep their durable intermediate output.

Jobs that write tables (staged data, fitted state, models, stream progress)
put them under the shared folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach and which survives the loss of any executor.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for this session."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder on shared storage "
            "that every executor can reach")
    return base.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, one level per part.  The library version
    is part of the path, so output written by another version is never reused."""
    from dossier import __version__

    return "/".join([shared_root(spark), "dossier", __version__, *parts])


def input_tag(root: str) -> str:
    """A short stable name for an input folder, so that outputs derived from
    different inputs never share a path and reruns on the same input do."""
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]


def new_run_path(spark: SparkSession, root: str, job: str) -> str:
    """A folder of its own for one run of ``job``, so that results of earlier
    runs over ``root`` stay readable."""
    return shared_path(spark, job, input_tag(root), uuid.uuid4().hex)
