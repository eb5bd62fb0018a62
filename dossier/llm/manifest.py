"""A Merkle tree over a dataset, with a proof for every row.

Rows are leaves.  Within each group, every few consecutive nodes are hashed to
their parent until one is left, the group's subroot; subroots are joined to the
root in the same way.  A row's proof is the list of siblings on its way to the
root.  Proofs come from pointer jumping: each inner node holds the siblings up
to some ancestor, and joining this table with itself doubles the distance to
that ancestor, so a tree of height h takes about log2(h) joins.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.operators.ordering import row_positions

FAN = 3
TOP = 32  # levels of the tree over subroots count from here
LEVELS = 64

_NO_BYTES = "CAST('' AS BINARY)"
_STEP = "struct<before: binary, after: binary, top: boolean>"


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def row_digest(*columns: str | Column) -> Column:
    """SHA-256, as bytes, of a row: each value as its length in bytes, a colon and
    the value; ``-`` for null."""
    values = [F.col(c) if isinstance(c, str) else c for c in columns]
    texts = [c.cast("string") for c in values]
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts]), 256))


def fold(digest: Column, proof: Column) -> Column:
    """The digest of the ancestor that ``digest`` leads to with the siblings in ``proof``."""
    return F.aggregate(proof, digest, lambda below, step: F.unhex(F.sha2(
        _hex(F.concat(step["before"], below, step["after"])), 256)))


def _node(first: str, level: int) -> Column:
    """The id of a node: its first leaf and its level."""
    return F.col(first) * LEVELS + level


def _levels(nodes: DataFrame, most: int, base: int) -> tuple[list[DataFrame], DataFrame]:
    """Join ``nodes`` to parents until each tree has one node.

    ``nodes`` has ``tree``, ``place`` in it, ``left`` (nodes of that tree, ``most`` at
    most), ``first`` leaf, ``id``, ``digest`` and ``row``.  Returns the stored runs of
    siblings level by level, and the roots.
    """
    levels, roots = [], []
    while True:
        roots.append(nodes.where("left = 1").select("first", "id", "digest"))
        if most <= 1:
            return levels, reduce(DataFrame.union, roots)
        members = F.array_sort(F.collect_list(F.struct("place", "first", "id", "digest", "row")),
                               lambda a, b: (a["place"] - b["place"]).cast("int"))
        runs = nodes.where("left > 1").groupBy(
            "tree", "left", F.floor(F.col("place") / FAN).alias("run")).agg(members.alias("members"))
        above = _node("first", base + len(levels) + 1)
        runs = (runs.withColumn("first", F.col("members")[0]["first"])
                .withColumn("above", above)
                .withColumn("digest", F.unhex(F.sha2(_hex(F.expr(
                    f"aggregate(members, {_NO_BYTES}, (all, m) -> concat(all, m.digest))")), 256)))
                .checkpoint())
        levels.append(runs)
        most = -(-most // FAN)
        nodes = runs.select("tree", F.col("run").alias("place"),
                            F.ceil(F.col("left") / FAN).alias("left"), "first",
                            F.col("above").alias("id"), "digest", F.lit(None).alias("row"))


def _steps(runs: DataFrame, top: bool, *more: str) -> DataFrame:
    """One row for each member of ``runs``, with its siblings as the first step of a proof."""
    siblings = [f"aggregate(filter(members, s -> s.place {side} m.place), {_NO_BYTES}, "
                "(all, s) -> concat(all, s.digest))" for side in "<>"]
    return runs.select("above", *more, F.expr(
        f"inline(transform(members, m -> struct(m.id AS id, m.digest AS digest, m.row AS row, "
        f"array(struct({siblings[0]} AS before, {siblings[1]} AS after, {top} AS top)) AS proof)))"))


def _jump(links: DataFrame, height: int) -> DataFrame:
    """Lengthen the proofs of ``links`` (``id``, ``above``, ``proof``) up to the root,
    at most ``height`` levels.

    After n joins a node's proof reaches 2**n levels up.  Only nodes more than that
    many levels above the leaves can be met then, so this side shrinks fast: where
    many nodes share an ancestor, there are few ancestors.
    """
    distance = 1
    while distance < height:
        far = links.where(F.col("id") % LEVELS > distance).select(
            F.col("id").alias("met"), F.col("above").alias("next"), F.col("proof").alias("rest"))
        links = links.join(far, F.col("above") == F.col("met"), "left").select(
            "id", F.col("next").alias("above"),
            F.when(F.col("rest").isNull(), F.col("proof"))
            .otherwise(F.concat("proof", "rest")).alias("proof")).checkpoint()
        distance *= 2
    return links


def merkle_proofs(rows: DataFrame, group: str, order: list[str], digest: str,
                  keep: list[str]) -> tuple[str, DataFrame]:
    """The root over ``rows``, and ``keep``, ``leaf`` and ``proof`` of each row.

    ``digest`` names the column with the rows' digests.  Leaves are ordered by
    ``order`` within ``group``, and groups by value, null first; rows that are equal in
    ``order`` go by digest.  ``fold(leaf, proof)`` gives the root, and with the steps that
    aren't ``top`` the group's subroot.  A single row is its own root.  No rows give
    the digest of nothing and no proofs.
    """
    own = rows.select(F.col(group).alias("group"), *[F.col(c).alias(f"order{i}") for i, c in enumerate(order)],
                      F.col(digest).alias("digest"), F.struct(*keep).alias("row")).checkpoint()
    keys = [f"order{i}" for i in range(len(order))]
    placed = row_positions(own, [], ["group", *keys, "digest"], "first").select(
        "group", "first", "digest", "row").checkpoint()
    groups = placed.groupBy(F.col("group").alias("of")).agg(
        F.min("first").alias("tree"), F.count("*").alias("left")).checkpoint()
    count, most = groups.agg(F.count("*"), F.max("left")).first()
    leaves = placed.join(groups, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("first") - F.col("tree")).alias("place"), "left", "first",
        _node("first", 0).alias("id"), "digest", "row").checkpoint()
    within, subroots = _levels(leaves, most or 0, 0)
    several = row_positions(subroots, [], ["first"], "place").select(
        F.lit(0).cast("long").alias("tree"), "place", F.lit(count).alias("left"), "first",
        "id", "digest", F.lit(None).alias("row"))
    across, roots = _levels(several, count, TOP)
    root = roots.select(_hex(F.col("digest"))).first()
    links = [_steps(runs, top).select("id", "above", "proof")
             for part, top in ((within[1:], False), (across, True)) for runs in part]
    alone = leaves.where("left = 1").select("id", "digest", "row")
    nothing = rows.sparkSession.createDataFrame([], f"id long, above long, proof array<{_STEP}>")
    reach = _jump(reduce(DataFrame.union, links, nothing), len(links)).select(
        F.col("id").alias("met"), F.col("proof").alias("rest"))
    parts = [alone.withColumn("proof", F.array().cast(f"array<{_STEP}>")).join(
        reach, F.col("id") == F.col("met"), "left")]
    if within:
        # Siblings share all of their proof but its first step, so they are joined together.
        parts.append(_steps(within[0].join(reach, F.col("above") == F.col("met"), "left"),
                            False, "met", "rest").select("id", "digest", "row", "proof", "met", "rest"))
    proofs = reduce(DataFrame.union, parts).select(
        "row.*", F.col("digest").alias("leaf"),
        F.concat("proof", F.coalesce("rest", F.array().cast(f"array<{_STEP}>"))).alias("proof"))
    return (root[0] if root else hashlib.sha256().hexdigest()), proofs


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Every document's leaf, subroot, root and proof, and whether the proof still holds
    after line breaks were taken out of half of the texts."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    others = ["doc_id", "source", "lang", "n_chars"]
    joined = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    rows = docs.select("doc_id", "source", row_digest(*others, "text").alias("digest"),
                       F.when(joined != F.col("text"), row_digest(*others, joined)).alias("changed"))
    top, proofs = merkle_proofs(rows, "source", ["doc_id"], "digest", ["doc_id", "changed"])
    siblings = F.aggregate("proof", F.expr(_NO_BYTES),
                           lambda all_, step: F.concat(all_, step["before"], step["after"]))
    folded = _hex(fold(F.coalesce("changed", "leaf"), F.col("proof")))
    return proofs.select(
        "doc_id", _hex(F.col("leaf")).alias("leaf"),
        _hex(fold(F.col("leaf"), F.filter("proof", lambda step: ~step["top"]))).alias("subroot"),
        F.lit(top).alias("root"), F.sha2(_hex(siblings), 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
