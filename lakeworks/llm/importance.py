"""Draws documents whose word use is like that of a target collection.

Words, or runs of a few of them, are hashed into buckets. A bucket's gain is the logarithm of how
much more often the target holds it than the documents do, and a document's weight is the mean gain
of its features. Adding a random number drawn from the Gumbel distribution to each weight and taking the
highest sums is the same as drawing without replacement with chances in proportion to the
exponential of the weights. The random number is a hash of the document's id, so a draw can be repeated.

Texts are worked on as Arrow columns: lower-cased, split and dictionary-encoded at once, so each
different word of a batch is hashed a single time and features are whole numbers from there on.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeworks.operators.ordered import positions
from lakeworks.session import fresh_dir

#: What lies between words: every ASCII character but digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
PIECE = 4 << 20  # bytes of text split at once; a longer text is split alone
UNIT = 1000  # gains and weights are whole thousandths
MADE = ("n_words", "n_features", "weight", "score", "rank")


def _pieces(texts: pa.Array) -> Iterator[pa.Array]:
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, done + PIECE, "right")))
        yield texts.slice(at, end - at)
        at = end


def features(texts: pa.Array, runs: tuple[int, int] = (1, 1)) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece of the texts: every feature's bucket and text (from 0 in the piece), and the texts' numbers of words.

    Features are runs of ``runs[0]`` to ``runs[1]`` consecutive words joined by one space, repeats included.
    """
    for piece in _pieces(texts):
        split = pc.split_pattern_regex(pc.ascii_lower(piece), pattern=BETWEEN)
        owner = pc.list_parent_indices(split).to_numpy()
        coded = pc.dictionary_encode(pc.list_flatten(split))
        kinds, index = [w.encode() for w in coded.dictionary.to_pylist()], coded.indices.to_numpy()
        if b"" in kinds:  # what lies before a text's first word and after its last one
            real = index != kinds.index(b"")
            index, owner = index[real], owner[real]
        hashes, run, start = np.array([crc32(w) for w in kinds], np.int64), index, np.arange(len(index))
        buckets, owners = [], []
        for length in range(1, runs[1] + 1):
            if length > 1:  # a run and the word that follows it in the same text
                end = np.minimum(start + length - 1, len(index) - 1)
                longer = (start + length <= len(index)) & (owner[start] == owner[end])
                start, end = start[longer], end[longer]
                pairs, run = np.unique(run[longer].astype(np.int64) * len(kinds) + index[end], return_inverse=True)
                ends = [b" " + kinds[w] for w in (pairs % len(kinds)).tolist()]
                hashes = np.array([crc32(w, h) for w, h in zip(ends, hashes[pairs // len(kinds)].tolist(), strict=True)], np.int64)
            if length >= runs[0]:
                buckets.append((hashes % BUCKETS)[run])
                owners.append(owner[start])
        yield np.concatenate(buckets), np.concatenate(owners), np.bincount(owner, minlength=len(piece))


def bucket_counts(texts: DataFrame, text: str = "text", runs: tuple[int, int] = (1, 1)) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets, _, _ in features(batch.column(0), runs):
                counts += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """The gain of each bucket in thousandths, from its counts in the target and in the documents, each plus one."""
    all_t, all_s = float(target.sum() + BUCKETS), float(source.sum() + BUCKETS)
    return np.array([floor(UNIT * log((t + 1) * all_s / ((s + 1) * all_t))) for t, s in zip(target.tolist(), source.tolist(), strict=True)])


def weigh(docs: DataFrame, gain: np.ndarray, text: str = "text", runs: tuple[int, int] = (1, 1)) -> DataFrame:
    """``docs`` without their text, with ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down."""
    kept = [c for c in docs.columns if c != text and c not in MADE]
    source = docs.select(*kept, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for buckets, owner, words in features(batch.column(len(kept)), runs):
                n = np.bincount(owner, minlength=len(words))
                total = np.bincount(owner, gain[buckets], minlength=len(words)).astype(np.int64)
                found.append((words, n, total // np.maximum(n, 1)))
            made = [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *made], names=[*kept, *MADE[:3]])

    out = StructType([f for f in source.schema if f.name != text])
    for name in MADE[:3]:
        out = out.add(name, "long")
    return source.mapInArrow(run, out)


def gumbel(key: Column, seed: int) -> Column:
    """A number from the Gumbel distribution in thousandths, fixed by the seed and the key (NULL counts as empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(2.0**32)
    return F.floor(-UNIT * F.log(-F.log(share)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
    key: str = "doc_id", text: str = "text", runs: tuple[int, int] = (1, 1),
) -> DataFrame:
    """``docs`` without their text, with ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred (rounded down) are drawn:
    those with the highest scores, ties to the smaller key. They are ranked from 1; the others' rank is NULL.
    A missing text has no words, and a text without features has weight 0. Repeated rows share
    their random number and are drawn each by itself. Columns with one of these names are replaced.
    """
    gain = gains(bucket_counts(target, text, runs), bucket_counts(docs, text, runs))
    weighed = weigh(docs, gain, text, runs)
    folder = fresh_dir(docs.sparkSession, "importance")
    weighed.withColumns({"score": F.col("weight") + gumbel(F.col(key), seed), "_may": F.col("n_words") >= least_words}).write.parquet(f"{folder}/scores")
    scored = docs.sparkSession.read.parquet(f"{folder}/scores")
    placed = positions(scored, [F.desc("score"), key], f"{folder}/ordered", ["_may"])
    drawn = F.col("_may") & (F.col("position") < F.floor(F.col("members") * percent / 100))
    return placed.withColumn("rank", F.when(drawn, F.col("position") + 1)).drop("n_words", "_may", "position", "members")
