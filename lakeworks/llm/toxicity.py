"""Toxicity scores from boosted trees over a few dense features of each text.

The features are densities of toxic words, nearness of second-person words to them, capitals,
punctuation and disguised spelling. The lexicon of toxic words, and of word beginnings that mark
them in other languages, is learned from labelled documents. It is learned on one half and
applied to the other when the trees are fitted, so that chance words do not mislead them.
Isotonic regression on documents kept apart turns the trees' output into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.llm import text as tx

SAMPLE = 20_000  # labelled documents to learn from, at most
TERMS = 2000  # lexicon entries, at most
BEGINNINGS = (4, 6, 8)  # bytes of a word's beginning
#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tuyo usted ustedes"
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
TREE_PARTS = 4  # partitions of the sample's features, under 2 MB in all, which every tree level reads again
NEAR = 5  # words between a second-person word and a toxic one, at most


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words (runs of letters) and of their beginnings, one row for each kind; text of each word; letters."""
    lowered = tx.LOWER[data]
    letter = np.append(_LETTER[lowered[: offsets[-1]]], False)
    edge = np.flatnonzero(np.diff(np.append(False, letter).astype(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    # A run across two texts is two words.
    cut = offsets[1:-1][letter[offsets[1:-1]] & letter[np.maximum(offsets[1:-1] - 1, 0)]]
    starts, ends = np.union1d(starts, cut), np.union1d(ends, cut)
    lengths = ends - starts
    rows = [tx.hash_spans(lowered, starts, lengths)]
    for n in BEGINNINGS:
        beginning = tx.hash_spans(lowered, starts, np.minimum(lengths, n)) + np.uint64(n)
        rows.append(np.where(lengths > n, beginning, np.uint64(0)))
    return np.stack(rows), np.searchsorted(offsets[1:], starts, "right"), letter


def _held(values: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """Which values a sorted lexicon holds."""
    if not len(lexicon):
        return np.zeros(len(values), bool)
    at = np.searchsorted(lexicon, values)
    return lexicon[np.minimum(at, len(lexicon) - 1)] == values


def features(data: np.ndarray, offsets: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """One row of dense features for each text."""
    count = len(offsets) - 1
    hashes, owner, letter = terms(data, offsets)
    per_text = lambda x: np.bincount(owner, x, minlength=count)
    words = np.maximum(per_text(np.ones(len(owner))), 1)
    toxic = _held(hashes[0], lexicon)
    begins = np.zeros(len(owner), bool)
    for row in hashes[1:]:
        begins |= _held(row, lexicon)
    you = _held(hashes[0], _SECOND)
    either = toxic | begins
    marks = np.append(0, np.cumsum(you))
    at = np.arange(len(owner))
    beside = either & (marks[np.minimum(at + NEAR + 1, len(owner))] > marks[np.maximum(at - NEAR, 0)])
    body, size = data[: offsets[-1]], np.maximum(np.diff(offsets), 1)
    total = lambda x: np.diff(np.append(0, np.cumsum(x, dtype=np.int64))[offsets])
    visible = letter[:-1] | tx.SEPARATOR[body]
    disguised = np.zeros(len(body), bool)  # a digit or symbol between two letters
    disguised[1:-1] = letter[:-3] & ~visible[1:-1] & letter[2:-1] & (body[1:-1] != 39) if len(body) > 2 else False
    return np.stack(
        [
            per_text(toxic) / words,
            np.log1p(per_text(toxic)),
            per_text(begins) / words,
            np.log1p(per_text(begins)),
            per_text(beside) / words,
            total((body >= 65) & (body < 91)) / size,
            total(~visible) / size,
            total((body == 33) | (body == 63)) / size,
            total(disguised) / words,
            np.log1p(words),
        ],
        axis=1,
    )


def _hash_words(said: str) -> np.ndarray:
    data = np.frombuffer(said.encode() + bytes(16), np.uint8)
    return np.unique(terms(data, np.array([0, len(data) - 16]))[0][0])


_SECOND = _hash_words(SECOND_PERSON)


def learn_lexicon(held: DataFrame, entries: int = TERMS) -> dict[int, np.ndarray]:
    """Sorted hashes of terms that mark toxic texts, by half: from half 0, from half 1, and from both (2).

    ``held`` has ``text``, ``toxic`` and ``half``. A term counts once a text. It enters if its
    log-likelihood gain is clear and at least four in five texts that hold it are toxic.
    """

    def run(batches):
        for batch in batches:
            for at, end, data, offsets in tx.slices(batch.column("text")):
                hashes, owner, _ = terms(data, offsets)
                own, term = np.tile(owner, len(hashes)), hashes.ravel()
                order = np.lexsort((term, own))
                own, term = own[order], term[order]
                first = np.append(True, (own[1:] != own[:-1]) | (term[1:] != term[:-1]))[: len(own)]
                own, term = own[first], term[first]
                labels = [batch.column(c).slice(at, end - at).to_numpy()[own] for c in ("half", "toxic")]
                columns = [pa.array(term.view(np.int64)), *map(pa.array, labels)]
                yield pa.RecordBatch.from_arrays(columns, names=["term", "half", "toxic"])

    sizes = {(r.half, r.toxic): r.n for r in held.groupBy("half", "toxic").agg(F.count("*").alias("n")).collect()}
    seen = held.select("text", "half", "toxic").mapInArrow(run, "term long, half int, toxic int").where("term != 0")
    count = lambda half, toxic: F.count_if((F.col("half") == half) & (F.col("toxic") == toxic))
    counts = seen.groupBy("term").agg(*(count(h, t).alias(f"n{h}{t}") for h in (0, 1) for t in (0, 1)))
    sides = {0: ("n01", "n00"), 1: ("n11", "n10"), 2: ("(n01 + n11)", "(n00 + n10)")}
    clear = {half: f"{bad} >= 3 and {bad} >= 4 * {good}" for half, (bad, good) in sides.items()}
    counts = counts.where(" or ".join(f"({c})" for c in clear.values())).checkpoint()
    out = {}
    for half, (bad, good) in sides.items():
        halves = (0, 1) if half == 2 else (half,)
        odds = (sum(sizes.get((h, 0), 0) for h in halves) + 1) / (sum(sizes.get((h, 1), 0) for h in halves) + 1)
        gain = F.expr(f"{bad} * ln(({bad} + 0.1) / ({good} + 0.1) * {odds})")
        found = counts.where(clear[half]).select("term", gain.alias("gain")).where("gain > 8")
        found = found.orderBy(F.desc("gain"), "term").limit(entries).collect()
        out[half] = np.sort(np.array([r.term for r in found], np.int64).view(np.uint64))
    return out


def with_features(docs: DataFrame, lexicons: dict[int, np.ndarray], which: str | None = None) -> DataFrame:
    """``docs`` with ``features``, by the lexicon that column ``which`` names, or by the whole one."""
    kept = [f for f in docs.schema.fields if f.name != "features"]
    schema = T.StructType([*kept, T.StructField("features", T.ArrayType(T.DoubleType()))])

    def run(batches):
        for batch in batches:
            for at, end, data, offsets in tx.slices(batch.column("text")):
                part = batch.slice(at, end - at)
                if which is None:
                    x = features(data, offsets, lexicons[2])
                else:
                    own = part.column(which).to_numpy()
                    x = np.where((own == 0)[:, None], *(features(data, offsets, lexicons[k]) for k in (0, 1)))
                flat = pa.array(x.ravel())
                rows = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), flat)
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), rows], names=schema.names)

    return docs.mapInArrow(run, schema)


@dataclass
class ToxicityModel:
    """What scoring needs; without trees (too few labels) every text scores ``rate``."""

    lexicons: dict[int, np.ndarray]
    trees: GBTClassificationModel | None
    curve: IsotonicRegressionModel | None
    rate: float


def train(docs: DataFrame, labels: DataFrame, allowed: Column, key: str = "doc_id", sample: int = SAMPLE) -> ToxicityModel:
    """A model from at most ``sample`` labelled documents that ``allowed``, a condition on the key, admits.

    ``labels`` holds the key and ``toxic`` (0 or 1).
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col(key).isNotNull() & allowed)
    known = known.select(key, F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64(key), key).limit(sample)
    dealt = F.pmod(F.xxhash64(F.col(key), F.lit(1)), F.lit(6)).cast("int")
    held = docs.select(key, "text").join(F.broadcast(known), key).select(
        "text", "toxic", (dealt % 2).alias("half"), (dealt >= 4).alias("apart")
    ).checkpoint()
    rate = held.agg(F.coalesce(F.avg("toxic"), F.lit(0.0)), F.count_distinct("toxic")).first()
    if rate[1] < 2:
        return ToxicityModel({2: np.zeros(0, np.uint64)}, None, None, float(rate[0]))
    lexicons = learn_lexicon(held)
    # Each half is described by the lexicon of the other.
    rows = with_features(held.withColumn("other", 1 - F.col("half")), lexicons, "other").select(
        array_to_vector("features").alias("features"), F.col("toxic").cast("double").alias("label"), "apart"
    ).repartition(TREE_PARTS).checkpoint()
    fitted = rows.where(~F.col("apart"))
    if fitted.select("label").distinct().count() < 2:
        return ToxicityModel(lexicons, None, None, float(rate[0]))
    trees = GBTClassifier(maxIter=20, maxDepth=3, maxBins=64, stepSize=0.2, seed=7).fit(fitted)
    apart = _raw(trees.transform(rows.where("apart"))).select("raw", "label")
    curve = IsotonicRegression(featuresCol="raw").fit(apart) if apart.limit(1).count() else None
    return ToxicityModel(lexicons, trees, curve, float(rate[0]))


def _raw(scored: DataFrame) -> DataFrame:
    return scored.withColumn("raw", vector_to_array("probability")[1])


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Columns of ``docs`` other than ``text`` and ``toxicity``, with ``toxicity`` from 0 to 1; missing texts count as empty."""
    kept = [c for c in docs.columns if c not in ("text", "toxicity")]
    if model.trees is None:
        return docs.select(*kept, F.lit(model.rate).alias("toxicity"))
    # The other columns travel as one, so that none clashes with those the models add.
    packed = docs.select(F.struct(*kept).alias("row"), "text")
    rows = with_features(packed, model.lexicons).select("row", array_to_vector("features").alias("features"))
    scored = _raw(model.trees.transform(rows)).select("row", "raw")
    if model.curve is None:
        return scored.select("row.*", F.col("raw").alias("toxicity"))
    # A trace of the trees' own output keeps the order of texts that share a step of the curve.
    blend = 0.98 * F.col("prediction") + 0.02 * F.col("raw")
    return model.curve.transform(scored).select("row.*", blend.alias("toxicity"))
