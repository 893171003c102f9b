"""Benchmark items that a corpus contains, word for word or paraphrased.

Candidates come from latent semantic retrieval. Items are TF-IDF vectors over their own words,
weighted by how many documents of the whole corpus hold each word. A randomised singular value
decomposition, whose products Spark sums over the items, gives a small latent space. Overlapping
windows of every document are projected into it and compared with all items by cosine. Since that
tells little of items whose words most documents hold, or that are much longer than a window, places
that hold enough of an item's rarest words are candidates too, however common these words are: no text
can hold an item without them. For each candidate the longest common subsequence of words decides: most of the item in order is a copy;
a good part of it is a paraphrase if the item's answer is there too.

Items are taken in batches, so that what is broadcast stays small for any benchmark.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.llm import text as tx
from lakeworks.llm.blocks import among

WINDOW, STRIDE = 32, 16  # words
RANK = 96  # latent dimensions, at most
ALIKE = 0.45  # least cosine of a candidate
MASS = 0.2  # least share of the item's weight in a window
COPY, PARAPHRASE, ANSWER = 0.8, 0.65, 0.5
BATCH = 5000
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True
MATCHES = "array<struct<item_id:{kind},kind:string,share:double,cosine:double>>"


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words without punctuation and case (of Latin letters), and each text's first word (plus the end)."""
    lowered = tx.LOWER[data]
    accent = np.flatnonzero(lowered[:-1] == 0xC3) + 1
    accent = accent[(lowered[accent] >= 0x80) & (lowered[accent] <= 0x9E) & (lowered[accent] != 0x97)]
    lowered[accent] += 0x20
    inside = np.append(False, _WORD[lowered[: offsets[-1]]])
    begins = inside[1:] & ~inside[:-1]
    texts = offsets[:-1][offsets[:-1] < offsets[-1]]
    begins[texts] = inside[1:][texts]
    ends = inside[1:].copy()
    ends[:-1] &= ~inside[2:]
    ends[texts[texts > 0] - 1] = inside[1:][texts[texts > 0] - 1]
    starts = np.flatnonzero(begins)
    return tx.hash_spans(lowered, starts, np.flatnonzero(ends) + 1 - starts), np.searchsorted(starts, offsets)


def words_of(text: str) -> np.ndarray:
    data = np.frombuffer((text or "").encode() + bytes(16), np.uint8)
    return plain_words(data, np.array([0, len(data) - 16]))[0]


def answer_of(text: str) -> str:
    """What an item without a separate answer is taken to answer with: its last sentence."""
    parts = [p for p in re.split(r"(?<=[.!?:])\s+", (text or "").strip()) if re.search(r"\w", p)]
    return parts[-1] if parts else ""


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, by whole rows of bits."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for x in b:
        if hit := places.get(x):
            low = row & hit
            row = (row + low | row - low) & full
    return len(a) - row.bit_count()


@dataclass
class Items:
    """A batch of benchmark items in the latent space; everything a task needs to search with."""

    ids: list
    words: list[list[int]]
    answers: list[list[int]]
    vocabulary: np.ndarray
    weights: np.ndarray
    basis: np.ndarray
    latent: np.ndarray
    mass: np.ndarray
    rare: RareWords


@dataclass
class RareWords:
    """Each item's rarest words, by word, and how many of them any text with the item holds."""

    first: np.ndarray  # of each word of the vocabulary (plus the end), in ``items``
    items: np.ndarray
    least: np.ndarray
    reach: np.ndarray  # words of text that are compared with an item


def _count_words(docs: DataFrame, text: str, vocabulary: np.ndarray) -> np.ndarray:
    """How many documents hold each word, and in the last place how many documents there are."""

    def run(batches):
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for at, end, data, offsets in tx.slices(batch.column(text)):
                hashes, first = plain_words(data, offsets)
                owner = np.repeat(np.arange(end - at), np.diff(first))
                hit = among(hashes, vocabulary)
                place = np.searchsorted(vocabulary, hashes[hit])
                total[:-1] += np.bincount(np.unique(owner[hit] * len(vocabulary) + place) % len(vocabulary), minlength=len(vocabulary))
                total[-1] += end - at
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["word", "n"])

    out = np.zeros(len(vocabulary) + 1, np.int64)
    for r in docs.select(text).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        out[r.word] = r.n
    return out


def _product(items: DataFrame, vocabulary: np.ndarray, weights: np.ndarray, by: np.ndarray) -> np.ndarray:
    """``A' A by`` for the items' matrix A, summed over tasks; its size is that of ``by``."""

    def run(batches):
        total = np.zeros(by.shape)
        for batch in batches:
            for x in batch.column("text").to_pylist():
                place = np.searchsorted(vocabulary, np.unique(words_of(x)))
                row = weights[place]
                row = row / max(np.linalg.norm(row), 1e-12)
                total[place] += row[:, None] * (row @ by[place])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    return sum(np.frombuffer(r.part).reshape(by.shape) for r in items.mapInArrow(run, "part binary").toLocalIterator())


def _rare_words(words: list[np.ndarray], vocabulary: np.ndarray, weights: np.ndarray) -> RareWords:
    """A text with an item lacks at most a known number of its words, so of any more than that it holds the rest."""
    held, least = [], []
    for w in words:
        place, times = np.unique(np.searchsorted(vocabulary, w), return_counts=True)
        order = np.argsort(-weights[place], kind="stable")
        total = np.cumsum(times[order])
        lacking = int((1 - PARAPHRASE) * len(w) + 1e-9)
        taken = int(np.searchsorted(total, lacking + max(1, len(w) // 4)))
        held.append(place[order[: taken + 1]])
        least.append(total[taken] - lacking)
    place, item = np.concatenate(held), np.repeat(np.arange(len(words)), [len(h) for h in held])
    order = np.argsort(place, kind="stable")
    first = np.searchsorted(place[order], np.arange(len(vocabulary) + 1))
    return RareWords(first, item[order], np.array(least), np.array([2 * len(w) + WINDOW for w in words]))


def prepare(docs: DataFrame, items: DataFrame, text: str = "text") -> Items:
    """Learns word weights from all documents and the latent space from the items ``(item_id, text, answer)``."""
    rows = items.collect()
    words = [words_of(r.text) for r in rows]
    vocabulary = np.unique(np.concatenate(words))
    counts = _count_words(docs, text, vocabulary)
    weights = np.log((counts[-1] + 1) / (counts[:-1] + 1)) ** 2 + 1e-6
    rank = min(RANK, len(rows), len(vocabulary))
    basis = np.random.default_rng(0).standard_normal((len(vocabulary), rank))
    for _ in range(3):  # power steps of the randomised decomposition
        basis = np.linalg.qr(_product(items.select("text"), vocabulary, weights, basis))[0]
    place = [np.searchsorted(vocabulary, np.unique(w)) for w in words]
    latent = np.stack([weights[p] @ basis[p] for p in place])
    return Items(
        [r.item_id for r in rows],
        [w.tolist() for w in words],
        [words_of(r.answer or answer_of(r.text)).tolist() for r in rows],
        vocabulary,
        weights,
        (weights[:, None] * basis).astype(np.float32),
        (latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)).astype(np.float32),
        np.array([weights[p].sum() for p in place]),
        _rare_words(words, vocabulary, weights),
    )


def _candidates(items: Items, place: np.ndarray, window: np.ndarray):
    """Windows and items that are alike. ``place``: of known words in the vocabulary; ``window``: that they lie in."""
    width = len(items.vocabulary)
    own = np.unique(window * width + place)
    window, place = own // width, own % width
    begin = np.flatnonzero(np.append(True, window[1:] != window[:-1])) if len(own) else window
    if not len(begin):
        return
    mass = np.add.reduceat(items.weights[place], begin)
    heavy = np.flatnonzero(mass >= MASS * items.mass.min())
    ends = np.append(begin[1:], len(own))
    for part in np.array_split(heavy, len(heavy) // 4096 + 1):
        if not len(part):
            continue
        size = ends[part] - begin[part]
        start = np.cumsum(size) - size
        rows = np.repeat(begin[part] - start, size) + np.arange(size.sum())
        z = np.add.reduceat(items.basis[place[rows]], start, axis=0)
        z /= np.maximum(np.linalg.norm(z, axis=1, keepdims=True), 1e-12)
        i, j = np.nonzero(z @ items.latent.T >= ALIKE)
        keep = mass[part[i]] >= MASS * items.mass[j]
        i, j = i[keep], j[keep]
        cosine = (z[i] * items.latent[j]).sum(1)
        yield from zip(window[begin[part[i]]].tolist(), j.tolist(), cosine.tolist(), strict=True)


def _places(rare: RareWords, hit: np.ndarray, place: np.ndarray, first: np.ndarray):
    """Texts, windows and items where enough of the item's rare words lie within its reach."""
    size = np.diff(rare.first)[place]
    rows = np.repeat(rare.first[place] - np.cumsum(size) + size, size) + np.arange(size.sum())
    item, at = np.divmod(np.sort(rare.items[rows] * first[-1] + np.repeat(hit, size)), max(first[-1], 1))
    end = np.arange(len(item)) + rare.least[item] - 1
    begin = np.flatnonzero(end < len(item))
    end = end[begin]
    near = (item[begin] == item[end]) & (at[end] - at[begin] < rare.reach[item[begin]])
    begin, end = begin[near], end[near]
    text = np.searchsorted(first, at[begin], "right") - 1
    same = at[end] < first[text + 1]
    text, begin, end = text[same], begin[same], end[same]
    window = (at[(begin + end) // 2] - first[text]) // STRIDE
    found = np.stack([text, window, item[begin]], axis=1)
    return found[np.append(True, (found[1:] != found[:-1]).any(1))[: len(found)]]


def _cosine(items: Items, words: np.ndarray, item: int) -> float:
    """How alike a window's words and an item are in the latent space."""
    words = np.unique(words[among(words, items.vocabulary)])
    z = items.basis[np.searchsorted(items.vocabulary, words)].sum(0)
    return float(z @ items.latent[item] / max(np.linalg.norm(z), 1e-12))


def search(items: Items, data: np.ndarray, offsets: np.ndarray) -> list[list[dict]]:
    """For every text, the items it contains."""
    hashes, first = plain_words(data, offsets)
    hit = np.flatnonzero(among(hashes, items.vocabulary))
    owner = np.searchsorted(first, hit, "right") - 1
    place = np.searchsorted(items.vocabulary, hashes[hit])
    places = _places(items.rare, hit, place, first)
    useful = items.weights[place] >= 4  # in the latent space, words in more than an eighth of all documents tell little
    owner, hit, place = owner[useful], hit[useful], place[useful]
    # Windows are numbered through all texts; each word lies in two of them, or one at a text's start.
    number = np.append(0, np.cumsum(np.diff(first) // STRIDE + 1))
    last = number[owner] + (hit - first[owner]) // STRIDE
    both = np.concatenate([np.maximum(last - k, number[owner]) for k in range(WINDOW // STRIDE)])
    best: dict[tuple[int, int], dict] = {}
    alike = (
        (text := int(np.searchsorted(number, window, "right")) - 1, window - int(number[text]), item, cosine)
        for window, item, cosine in _candidates(items, np.tile(place, WINDOW // STRIDE), both)
    )
    for text, window, item, cosine in chain(alike, ((*p, None) for p in places.tolist())):
        wanted = items.words[item]
        old = best.get((text, item))
        if old and old["share"] >= COPY:
            continue
        begin, end = first[text], first[text + 1]
        middle = begin + window * STRIDE
        near = hashes[max(begin, middle - len(wanted)) : min(end, middle + WINDOW + len(wanted))].tolist()
        held = set(near)
        if sum(w in held for w in wanted) < PARAPHRASE * len(wanted):
            continue
        share = common_words(wanted, near) / len(wanted)
        if share < COPY:
            answer = items.answers[item]
            if share < PARAPHRASE or sum(w in held for w in answer) < ANSWER * max(len(answer), 1):
                continue
        if not old or share > old["share"]:
            kind = "copy" if share >= COPY else "paraphrase"
            if cosine is None:
                cosine = _cosine(items, hashes[middle : min(end, middle + WINDOW)], item)
            best[text, item] = {"item_id": items.ids[item], "kind": kind, "share": share, "cosine": cosine}
    out: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
    for (text, _), found in sorted(best.items()):
        out[text].append(found)
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", batch: int = BATCH) -> DataFrame:
    """``docs`` with ``leaks``, the benchmark items in each text (a column of this name is replaced).

    ``benchmark`` has ``item_id``, ``text`` and, if known, ``answer``. Items without words are
    passed over; a missing text contains nothing.
    """
    kind = benchmark.schema["item_id"].dataType
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.where(F.col("text").rlike(r"[\p{L}\p{N}]")).select("item_id", "text", answer.alias("answer")).distinct()
    out = docs.drop("leaks").withColumn("leaks", F.array().cast(MATCHES.format(kind=kind.simpleString())))
    rounds = -(-items.count() // batch)
    schema = T.StructType(out.schema.fields)
    for r in range(rounds):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == r)
        if not part.limit(1).count():
            continue
        held = docs.sparkSession.sparkContext.broadcast(prepare(docs, part, text))
        out = out.mapInArrow(_add_leaks(held, text, schema), schema)
    return out


def _add_leaks(held, text: str, schema: T.StructType):
    def run(batches):
        for batch in batches:
            found = [m for _, _, data, offsets in tx.slices(batch.column(text)) for m in search(held.value, data, offsets)]
            at = batch.schema.get_field_index("leaks")
            if any(found):
                before = batch.column(at).to_pylist()
                leaks = pa.array([(a or []) + b for a, b in zip(before, found, strict=True)], batch.schema.field(at).type)
                batch = pa.RecordBatch.from_arrays([*batch.columns[:at], leaks, *batch.columns[at + 1 :]], names=schema.names)
            yield batch

    return run
