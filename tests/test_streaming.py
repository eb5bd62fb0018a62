"""Streamed blocks equal the batch blocks under any arrival order, and a
restart from committed progress counts no row twice."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from dossier.plans import blocks
from dossier.streaming import history_streams as hs
from tests.oracle import assert_frames_match, duckdb_frame, spark_frame


def _write_chunks(src: str, folder: str, chunks: int, names: list[str]) -> None:
    """Split a table into files in reverse row order (late rows first)."""
    table = pq.read_table(src)
    n = table.num_rows
    table = table.take(list(range(n - 1, -1, -1)))
    step = (n + chunks - 1) // chunks
    os.makedirs(folder, exist_ok=True)
    for i, name in enumerate(names):
        pq.write_table(table.slice(i * step, step), f"{folder}/{name}.parquet")


def test_cards_in_reverse_batches(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    landing = f"{scratch}/landing"
    _write_chunks(f"{root}/credit_card_balance.parquet", landing, 4, ["a", "b", "c", "d"])
    got = hs.stream_card_features(spark, root, source=landing, files_per_batch=1,
                                  out=f"{scratch}/run")
    assert_frames_match(spark_frame(got), duckdb_frame(root, blocks.CARD_FEATURES_SQL),
                        ["SK_ID_CURR"])


def test_instalments_restart_counts_once(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    landing = f"{scratch}/landing"
    table = pq.read_table(f"{root}/installments_payments.parquet")
    half = table.num_rows // 2
    os.makedirs(landing)
    pq.write_table(table.slice(0, half), f"{landing}/first.parquet")
    run = f"{scratch}/run"
    hs.stream_instalment_features(spark, root, source=landing, out=run).count()
    # More rows arrive after the first run has committed its progress.
    pq.write_table(table.slice(half), f"{landing}/second.parquet")
    got = hs.stream_instalment_features(spark, root, source=landing, out=run)
    assert_frames_match(spark_frame(got), duckdb_frame(root, blocks.INSTALMENT_FEATURES_SQL),
                        ["SK_ID_CURR"])
    again = hs.stream_instalment_features(spark, root, source=landing, out=run)
    assert_frames_match(spark_frame(again), duckdb_frame(root, blocks.INSTALMENT_FEATURES_SQL),
                        ["SK_ID_CURR"])


def test_bureau_latest_out_of_order(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    landing = f"{scratch}/landing"
    _write_chunks(f"{root}/bureau_balance.parquet", landing, 3, ["x", "y", "z"])
    got = hs.stream_bureau_latest(spark, root, source=landing, files_per_batch=1,
                                  out=f"{scratch}/run")
    assert_frames_match(spark_frame(got), duckdb_frame(root, blocks.LATEST_BUREAU_MONTH_SQL),
                        ["SK_ID_BUREAU"])
