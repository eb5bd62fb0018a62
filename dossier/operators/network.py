"""Weights of the feed-forward classifier, fitted where the rows are.

Each pass goes over all rows once.  Every task starts from the same weights, improves them
in small batches of its own rows (Adam with weight decay), and the results are averaged.
So a pass takes as many steps as the data has batches, and only weights are moved.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH = 64
RATE = 1e-3
DECAY = 0.3
ROWS_PER_TASK = 10_000  # with fewer, tasks take too few steps between two averages


def network_inputs(df: DataFrame, continuous: Sequence[str], widths: Mapping[str, int], *keep: str,
                   number: str = "float") -> DataFrame:
    """The columns ``keep``, the continuous features as ``numbers``, and as ``places`` the input
    that each category sets to 1; a code outside the vocabulary has the place after the last."""
    end, start, places = len(continuous) + sum(widths.values()), len(continuous), []
    for c, k in widths.items():
        places.append(F.when((F.col(c) >= 0) & (F.col(c) < k), F.col(c) + start).otherwise(end).cast("int"))
        start += k
    return df.select(*keep, F.array(*[F.col(c).cast(number) for c in continuous]).cast(f"array<{number}>").alias("numbers"),
                     F.array(*places).cast("array<int>").alias("places"))


def _flat(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False)


def _dense(numbers: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
    """The network's inputs of some rows, from their numbers and places."""
    n = len(numbers)
    x = np.zeros((n, width + 1), numbers.dtype)
    x[:, :numbers.shape[1]] = numbers
    x[np.arange(n)[:, None], places] = 1
    return x[:, :width]


def _inputs(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return _dense(*(_flat(batch, c).reshape(batch.num_rows, -1) for c in ("numbers", "places")), width)


def input_blocks(rows: DataFrame, label: str) -> DataFrame:
    """``rows``, which have ``network_inputs``, with many rows in each value of ``labels``,
    ``numbers`` and ``places``.  Tasks read such blocks as they are stored, however often."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = {"labels": batch.column(label).to_numpy(zero_copy_only=False).astype(np.float32),
                          "numbers": _flat(batch, "numbers").astype(np.float32),
                          "places": _flat(batch, "places").astype(np.int32)}
                yield pa.RecordBatch.from_pydict({c: pa.array([v.tobytes()], pa.binary()) for c, v in values.items()})

    return rows.select(label, "numbers", "places").mapInArrow(pack, "labels binary, numbers binary, places binary")


def unpacked(weights: np.ndarray, layers: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Matrix and offsets of each layer, as views of ``weights`` in Spark ML's order."""
    out, at = [], 0
    for n, m in zip(layers, layers[1:]):
        out.append((weights[at:at + n * m].reshape(n, m), weights[at + n * m:at + n * m + m]))
        at += n * m + m
    return out


def initial_weights(layers: Sequence[int], seed: int) -> np.ndarray:
    rng, weights = np.random.default_rng(seed), np.zeros(sum((n + 1) * m for n, m in zip(layers, layers[1:])), np.float32)
    for matrix, _ in unpacked(weights, layers):
        matrix[:] = rng.uniform(-1, 1, matrix.shape) * np.sqrt(6 / sum(matrix.shape))
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _forward(net: list, x: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The input of each layer, and the probability of class 1."""
    values = [x]
    for matrix, offset in net[:-1]:
        values.append(sigmoid(values[-1] @ matrix + offset))
    out = values[-1] @ net[-1][0] + net[-1][1]
    return values, sigmoid(out[:, 1] - out[:, 0])


def gradient(weights: np.ndarray, layers: Sequence[int], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Gradient of the mean cross-entropy of the rows ``x`` with labels ``y``."""
    net, out = unpacked(weights, layers), np.empty_like(weights)
    values, p = _forward(net, x)
    change = np.stack([y - p, p - y], axis=1) / len(y)
    for (matrix, _), (to_matrix, to_offset), value in zip(net[::-1], unpacked(out, layers)[::-1], values[::-1]):
        to_matrix[:], to_offset[:] = value.T @ change, change.sum(axis=0)
        if value is not x:
            change = (change @ matrix.T) * value * (1 - value)
    return out


def fit_weights(rows: DataFrame, label: str, layers: Sequence[int], passes: int, weights: np.ndarray) -> np.ndarray:
    """``weights`` after ``passes`` over ``rows``, which have ``network_inputs``."""
    return fit_blocks(input_blocks(rows, label), layers, passes, weights)


def fit_blocks(blocks: DataFrame, layers: Sequence[int], passes: int, weights: np.ndarray) -> np.ndarray:
    """``weights`` after ``passes`` over the rows in ``blocks``, which come from ``input_blocks``."""
    layers, decayed = list(layers), np.zeros_like(weights)
    for matrix, _ in unpacked(decayed, layers):
        matrix[:] = RATE * DECAY

    def one_pass(state: np.ndarray, steps: float):
        def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (w, mean, square), step, n = state.copy(), steps, 0
            for labels, numbers, places in (block for b in batches for block in zip(*b.columns)):
                y = np.frombuffer(labels.as_buffer(), np.float32)
                numbers = np.frombuffer(numbers.as_buffer(), np.float32).reshape(len(y), -1)
                places = np.frombuffer(places.as_buffer(), np.int32).reshape(len(y), -1)
                for i in range(0, len(y), BATCH):
                    x = _dense(numbers[i:i + BATCH], places[i:i + BATCH], layers[0])
                    g, step = gradient(w, layers, x, y[i:i + BATCH]), step + 1
                    mean += 0.1 * (g - mean)
                    square += 0.001 * (g * g - square)
                    w -= decayed * w + RATE / (1 - 0.9 ** step) * mean / (
                        np.sqrt(square / (1 - 0.999 ** step)) + 1e-7)
                n += len(y)
            if n:
                total = np.append(np.stack([w, mean, square]).astype(np.float64).ravel(), [step, 1]) * n
                yield pa.RecordBatch.from_pydict({"total": pa.array([total.tobytes()], pa.binary())})
        return improve

    state, steps = np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)]), 0.0
    for _ in range(passes):
        totals = blocks.select("labels", "numbers", "places").mapInArrow(one_pass(state, steps), "total binary")
        total = totals.rdd.map(lambda r: np.frombuffer(r[0])).treeReduce(np.add)
        state = (total[:-2] / total[-1]).astype(np.float32).reshape(3, -1)
        steps = float(total[-2] / total[-1])  # a NumPy scalar would make each step compute in 64 bits
    return state[0]


def network_scores(rows: DataFrame, layers: Sequence[int], weights: np.ndarray, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``rows``, and the probability of class 1 as ``SCORE``."""
    layers = list(layers)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = unpacked(weights, layers)
        for batch in batches:
            p = _forward(net, _inputs(batch, layers[0]))[1].astype(np.float64)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], pa.array(p)], [*keep, "SCORE"])

    schema = rows.select(*keep, F.lit(0.0).alias("SCORE")).schema
    return rows.select(*keep, "numbers", "places").mapInArrow(score, schema)


def exchanged_scores(rows: DataFrame, layers: Sequence[int], weights: np.ndarray, numbers: Sequence[float],
                     places: Sequence[int], *keep: str) -> DataFrame:
    """The columns ``keep``, ``SCORE``, and ``OTHERS``: the score with only one feature at its
    value in ``numbers`` or ``places``, for each.

    Only the first layer's sums differ between these, by the weights of one feature.
    """
    layers, values, n_numbers = list(layers), np.array(numbers, np.float64), len(numbers)
    codes = np.array(places, np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (first, offset), *rest = unpacked(weights, layers)
        of_place = np.vstack([first, np.zeros((1, first.shape[1]))])
        for batch in (b.slice(i, BATCH) for b in batches for i in range(0, b.num_rows, BATCH)):
            n, x = batch.num_rows, _inputs(batch, layers[0])
            own = batch.column("places").flatten().to_numpy(zero_copy_only=False).reshape(n, len(codes)).astype(np.int64)
            sums = np.concatenate([np.zeros((n, 1, first.shape[1])),
                                   (values - x[:, :n_numbers])[:, :, None] * first[:n_numbers],
                                   of_place[codes] - of_place[own]], axis=1) + (x @ first + offset)[:, None]
            p = _forward(rest, sigmoid(sums.reshape(-1, first.shape[1])))[1].reshape(n, -1)
            same = np.concatenate([x[:, :n_numbers] == values, own == codes], axis=1)
            others = np.where(same, p[:, :1], p[:, 1:])
            ends = np.arange(n + 1, dtype=np.int32) * others.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in keep], pa.array(p[:, 0]), pa.ListArray.from_arrays(ends, others.ravel())],
                [*keep, "SCORE", "OTHERS"])

    schema = rows.select(*keep, F.lit(0.0).alias("SCORE"), F.array(F.lit(0.0)).alias("OTHERS")).schema
    return rows.select(*keep, "numbers", "places").mapInArrow(score, schema)
