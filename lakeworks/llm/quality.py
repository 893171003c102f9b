"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own shape and that of the lines beside it, with a
reward for neighbouring lines that agree. Forward-backward gives each line's probability of
being good, and a document's quality is their length-weighted mean, calibrated by a logistic
curve. The model has some thirty numbers. It is fitted on a bounded sample of labelled documents,
whose lines take the document's label, and scores every document in one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.llm import text as tx

SAMPLE = 3000  # labelled documents to fit on, at most
FEATURES = 8
_KIND = np.full(256, 1, np.uint8)  # 0 separators, 1 letters, 2 capitals, 3 digits, 4 symbols
_KIND[:128] = 4
_KIND[[46, 44]] = _KIND[97:123] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3
_KIND[tx.SEPARATOR] = 0


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every line, and each text's first line index (plus the end)."""
    size = offsets[-1]
    breaks = np.flatnonzero(data[:size] == 10) + 1
    # A line begins with each text and after each line feed; a last line may be empty.
    text_of = np.searchsorted(offsets[1:], breaks - 1, "right")
    begin = np.concatenate([offsets[:-1], breaks])
    owner = np.concatenate([np.arange(len(offsets) - 1), text_of])
    order = np.lexsort((begin, owner))
    begin, owner = begin[order], owner[order]
    first = np.searchsorted(owner, np.arange(len(offsets)))
    ends = np.append(begin[1:], size)
    length = ends - begin
    total = lambda x: np.diff(np.append(0, np.cumsum(x, dtype=np.int64))[np.append(begin, size)])
    kinds = _KIND[data[:size]]
    seen = np.maximum(total(kinds > 0), 1)
    hashes, starts = _line_words(data, offsets)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    line = np.searchsorted(begin, starts, "right") - 1
    words = np.bincount(line, minlength=len(begin))
    repeats = np.bincount(line, again, minlength=len(begin))
    out = np.stack(
        [
            np.ones(len(begin)),
            total(kinds == 2) / seen,
            total(kinds == 3) / seen,
            total(kinds == 4) / seen,
            repeats / np.maximum(words, 1),
            np.minimum(seen / np.maximum(words, 1), 50) / 10,
            np.log1p(words) / 5,
            words == 0,
        ],
        axis=1,
    )
    return out, length, first


def _line_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lowered = tx.LOWER[data]
    starts, lengths, _ = tx.words(lowered, offsets)
    return tx.hash_spans(lowered, starts, lengths), starts


def with_neighbours(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features with those of the line before and after; zeros beyond a text's ends."""
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.concatenate([x, before, after], axis=1)


@dataclass
class LineCrf:
    """Weights of the line features, the reward for agreeing neighbours, and the calibration."""

    weights: np.ndarray
    agree: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def _pass(self, m: np.ndarray) -> np.ndarray:
        """Log odds that a neighbour with log odds ``m`` hands over."""
        return np.logaddexp(m + self.agree, 0) - np.logaddexp(m, self.agree)

    def marginals(self, unary: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each line's log odds of being good, and what reached it from before and from after.

        All texts advance together, line by line; longer texts go on alone.
        """
        forward, backward = np.zeros(len(unary)), np.zeros(len(unary))
        counts = np.diff(first)
        order = np.argsort(-counts, kind="stable")
        start, end, counts = first[:-1][order], first[1:][order] - 1, counts[order]
        for t in range(1, int(counts.max(initial=0))):
            live = int(np.searchsorted(-counts, -t))  # texts with more than t lines
            i, j = start[:live] + t, end[:live] - t
            forward[i] = self._pass(unary[i - 1] + forward[i - 1])
            backward[j] = self._pass(unary[j + 1] + backward[j + 1])
        return unary + forward + backward, forward, backward

    def evidence(self, unary: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each text's length-weighted mean probability of good lines, as log odds."""
        good = 1 / (1 + np.exp(-np.clip(self.marginals(unary, first)[0], -30, 30)))
        weight = length + 1.0
        mean = np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])
        mean = np.clip(mean, 1e-4, 1 - 1e-4)
        return np.log(mean / (1 - mean))

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * evidence + self.shift)))


def fit(x: np.ndarray, length: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 200) -> LineCrf:
    """Maximum likelihood with a small penalty, by gradient steps of adapted size."""
    z = with_neighbours(x, first)
    y = np.repeat(labels, np.diff(first)).astype(float)
    inner = np.ones(len(y), bool)
    inner[first[:-1]] = False  # lines with a line before them in their text
    inner = np.flatnonzero(inner)
    model = LineCrf(np.zeros(z.shape[1]))
    mean, square = np.zeros(z.shape[1] + 1), np.zeros(z.shape[1] + 1)
    each = np.repeat(1 / np.diff(first), np.diff(first)) / len(labels)  # texts weigh alike
    for step in range(1, steps + 1):
        unary = z @ model.weights
        odds, forward, backward = model.marginals(unary, first)
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        left, right = unary[inner - 1] + forward[inner - 1], unary[inner] + backward[inner]
        same = np.logaddexp(0, left + right) + model.agree
        differ = np.logaddexp(left, right)
        alike = 1 / (1 + np.exp(np.clip(differ - same, -30, 30)))
        slope = np.append(z.T @ ((y - good) * each), ((1 - alike) * each[inner]).sum())
        slope -= 1e-3 * np.append(model.weights, 10 * model.agree)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        model.weights = model.weights + move[:-1]
        model.agree = max(0.0, model.agree + float(move[-1]))
    evidence = model.evidence(z @ model.weights, length, first)
    at = np.array([1.0, 0.0])
    for _ in range(50):  # Newton steps of a penalised logistic fit
        p = 1 / (1 + np.exp(-np.clip(at[0] * evidence + at[1], -30, 30)))
        e = np.stack([evidence, np.ones(len(evidence))], axis=1)
        at = at - np.linalg.solve((e.T * (p * (1 - p))) @ e + 0.1 * np.eye(2), e.T @ (p - labels) + 0.1 * (at - [1, 0]))
    model.slope, model.shift = max(float(at[0]), 1e-3), float(at[1])
    return model


def train(docs: DataFrame, labels: DataFrame, allowed: Column, key: str = "doc_id", sample: int = SAMPLE) -> LineCrf:
    """A model from at most ``sample`` labelled documents that ``allowed``, a condition on the key, admits.

    ``labels`` holds the key and ``quality`` (0 or 1). Without any such document every text scores 0.5.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col(key).isNotNull() & allowed).select(key, "quality")
    known = known.orderBy(F.xxhash64(key), key).limit(sample)
    held = docs.select(key, "text").join(F.broadcast(known), key)

    def run(batches):
        for batch in batches:
            for at, end, data, offsets in tx.slices(batch.column("text")):
                x, length, first = line_features(data, offsets)
                flat = pa.ListArray.from_arrays(pa.array(first * FEATURES, pa.int32()), pa.array(x.ravel()))
                sizes = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(length))
                label = batch.column("quality").slice(at, end - at).cast(pa.int32())
                yield pa.RecordBatch.from_arrays([label, flat, sizes], names=["label", "x", "length"])

    rows = held.mapInArrow(run, "label int, x array<double>, length array<long>").toArrow()
    if not rows.num_rows:
        return LineCrf(np.zeros(3 * FEATURES))
    length = rows.column("length").combine_chunks()
    first = np.append(0, np.cumsum(length.value_lengths().to_numpy()))
    x = rows.column("x").combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    return fit(x, length.flatten().to_numpy(), first, rows.column("label").to_numpy())


def score_documents(docs: DataFrame, model: LineCrf) -> DataFrame:
    """``docs`` with ``quality_score`` from 0 to 1. Missing and empty texts count as one empty line."""
    kept = [f for f in docs.schema.fields if f.name != "quality_score"]
    schema = T.StructType([*kept, T.StructField("quality_score", T.DoubleType())])

    def run(batches):
        for batch in batches:
            unary, length, first = [], [], [np.zeros(1, np.int64)]
            for _, _, data, offsets in tx.slices(batch.column("text")):
                x, size, begin = line_features(data, offsets)
                unary.append(with_neighbours(x, begin) @ model.weights)
                length.append(size)
                first.append(begin[1:] + first[-1][-1])
            if unary:
                evidence = model.evidence(np.concatenate(unary), np.concatenate(length), np.concatenate(first))
                score = pa.array(model.score(evidence))
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), score], names=schema.names)

    return docs.mapInArrow(run, schema)
