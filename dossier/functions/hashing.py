"""Seeded, partition-independent hashing of keys into buckets, and digests of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_bucket(key: str | Column, seed: int = 42, buckets: int = 100) -> Column:
    """Bucket of a key: the first 8 hex digits of ``md5('<seed>:<key>')``,
    read as an unsigned integer, modulo ``buckets``.

    The bucket depends only on the key and the seed, never on other rows,
    row order or partitioning, so splits are reproducible anywhere.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("long") % F.lit(buckets)).cast("int")


def row_digest(columns: Sequence[str]) -> Column:
    """128 bits that tell rows apart, whatever their width, as a struct of two numbers.

    Null equals null and NaN equals NaN.  Hashes pass over nulls, so the places
    of nulls are hashed as well.
    """
    values = [F.col(f"`{c}`") for c in columns]
    nulls = [v.isNull() for v in values]
    return F.struct(F.xxhash64(*nulls, *values).alias("a"),
                    F.xxhash64(*reversed(values), *nulls).alias("b"))


def split_name(bucket: str | Column, test: int = 20, validation: int = 16) -> Column:
    """``'test'`` below ``test``, ``'validation'`` below ``test + validation``,
    else ``'train'``; with the defaults 20 %, 16 % and 64 % of 100 buckets."""
    b = _col(bucket)
    return (F.when(b < test, F.lit("test"))
            .when(b < test + validation, F.lit("validation"))
            .otherwise(F.lit("train")))
