"""Removal of every passage of at least ``LENGTH`` bytes that also starts anywhere else in the corpus.

This is prefix doubling on 64-bit names. The name of a string is made of the names of its two
halves, so names of 16, 32, 64, 128 and 200 bytes follow at growing offsets without a sort. Which
names are unique is settled by shuffles, as in a suffix array's reranking, and only strings that
are still not unique go on to the next round.

One row for every byte would multiply the input, so positions are settled in runs. Every string
of 200 bytes is assigned to its anchor, the least of its 16-byte names. Starts that lie at like
distances from their anchor form a run. All strings of a run share a core; if no other place has
that core, none of them is repeated. If two places have the same whole run, all of them are. Only
runs whose core also occurs with other surroundings are cut into shorter runs, down to one start.
Equal strings have equal anchors, so no repeat is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeworks.llm import blocks as bl
from lakeworks.llm import text as tx

LENGTH = 200
_UNIT = 16
#: Starts in a run, round by round.
RUNS = (93, 10, 1)
_MIXED = np.uint64(0xA5A5A5A5A5A5A5A5)


class Names:
    """Names of the strings of one slice of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        padded = np.concatenate([data, np.zeros(2 * LENGTH, np.uint8)])
        eight = np.ascontiguousarray(np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,)))
        self.unit = tx.mix(eight[:-8], eight[8:])
        self.offsets = offsets

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Names of the strings of ``length`` bytes, at least 16, at ``starts``."""
        if length == _UNIT:
            return self.unit[starts]
        half = _UNIT
        while 2 * half < length:
            half *= 2
        return tx.mix(self.of(starts, half), self.of(starts + (length - half), half))

    def segments(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last start, and anchor, of neighbouring strings with one anchor."""
        size, width = int(self.offsets[-1]), LENGTH - _UNIT + 1
        if size < LENGTH:
            return (np.zeros(0, np.int64),) * 3
        # Names above, positions below: the least is the leftmost of the least names.
        least = (self.unit[:size] & np.uint64(0xFFFFFFFF00000000)) | np.arange(size, dtype=np.uint64)
        reach = 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
        anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        last = self.offsets[1:] - LENGTH  # of each text's starts
        cut = np.union1d(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, self.offsets[:-1][last >= self.offsets[:-1]])
        owner = np.searchsorted(self.offsets, cut, "right") - 1
        until = np.minimum(np.append(cut[1:], size) - 1, last[owner])
        keep = until >= cut
        low, high = cut[keep], until[keep]
        return low, high, anchor[low]


def runs(low: np.ndarray, high: np.ndarray, anchor: np.ndarray, size: int):
    """Cuts starts into runs of ``size`` at fixed distances from the anchor: low, high, anchor, full run's first start."""
    begin, end = (low - anchor + LENGTH) // size, (high - anchor + LENGTH) // size
    count = end - begin + 1
    row = np.repeat(np.arange(len(low)), count)
    number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + begin[row]
    full = anchor[row] - LENGTH + number * size
    return np.maximum(low[row], full), np.minimum(high[row], full + size - 1), anchor[row], full


def _named(names: Names, low, high, anchor, full, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Name of each run's core, and of the run with all its surroundings."""
    # A full run may begin before its text or end after it, but its core lies in all of its strings.
    first, last = np.maximum(full, anchor - (LENGTH - _UNIT)), np.minimum(full + size - 1, anchor)
    core = np.zeros(len(low), np.uint64)
    for length in np.unique(LENGTH - (last - first)).tolist():
        own = np.flatnonzero(LENGTH - (last - first) == length)
        core[own] = names.of(last[own], length)
    core = tx.mix(core, (full - anchor + LENGTH).astype(np.uint64) + np.uint64(size << 32))
    if size == 1:
        return core, core
    whole = tx.mix(names.of(low, LENGTH), names.of(high, LENGTH))
    return core, tx.mix(whole, ((low - anchor + LENGTH) * LENGTH + high - low).astype(np.uint64) + np.uint64(size << 32))


def settle(names: Names, told: np.ndarray, rounds: int):
    """Starts found repeated in the rounds answered so far, as runs, and the runs to ask about next."""
    low, high, anchor = names.segments()
    found = []
    for size in RUNS[:rounds]:
        low, high, anchor, full = runs(low, high, anchor, size)
        core, whole = _named(names, low, high, anchor, full, size)
        same = bl.among(whole, told)
        found.append((low[same], high[same]))
        mixed = bl.among(core ^ _MIXED, told)
        low, high, anchor = low[mixed], high[mixed], anchor[mixed]
    return found, (low, high, anchor)


def _question(rounds: int, text: str, shards: int):
    size = RUNS[rounds]

    def ask(rows: pa.Table, told: np.ndarray):
        pairs = []
        for _, _, data, offsets in tx.slices(rows.column(text)):
            names = Names(data, offsets)
            left = settle(names, told, rounds)[1]
            pairs.append(np.stack(_named(names, *runs(*left, size), size), axis=1))
        pairs = np.concatenate(pairs) if pairs else np.zeros((0, 2), np.uint64)
        pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
        # Once for a run that the block has once, twice for one that it has more often.
        third = np.zeros(len(pairs), bool)
        third[2:] = pairs[2:, 1] == pairs[:-2, 1]
        pairs = pairs[~third]
        return bl.by_shard(pairs[:, 0], pairs, shards)

    return ask


def _answer(said: list[np.ndarray]) -> list[np.ndarray]:
    """For each block, the runs that occur at least twice, and the cores that occur in different runs."""
    pairs = np.concatenate(said).reshape(-1, 2)
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    core, whole = pairs[order, 0], pairs[order, 1]
    same_core, same = core[1:] == core[:-1], whole[1:] == whole[:-1]
    repeated = np.unique(whole[1:][same & same_core])
    mixed = np.unique(core[1:][same_core & ~same])
    out = []
    for x in said:
        own = x.reshape(-1, 2)
        wholes, cores = own[bl.among(own[:, 1], repeated), 1], own[bl.among(own[:, 0], mixed), 0]
        out.append(np.concatenate([np.unique(wholes), np.unique(cores) ^ _MIXED]))
    return out


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, kept, n_bytes, n_spans)``: the bytes of each text outside repeated passages.

    ``kept`` is binary, as a passage may begin or end inside a character. Missing texts count as
    empty; texts shorter than the passage length are kept whole.
    """
    blocks, count = bl.deal(docs, key, text)
    told = None
    for rounds in range(len(RUNS)):
        told = bl.ask(blocks, count, _question(rounds, text, count), _answer, told)
    kind = docs.schema[key].dataType.simpleString()

    def cut(rows: pa.Table, known: np.ndarray) -> pa.Table:
        kept, sizes, spans = [], [], []
        for _, _, data, offsets in tx.slices(rows.column(text)):
            size = int(offsets[-1])
            change = np.zeros(size + 1, np.int32)
            for low, high in settle(Names(data, offsets), known, len(RUNS))[0]:
                np.add.at(change, low, 1)
                np.add.at(change, high + LENGTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            begins[offsets[:-1][offsets[:-1] < size]] = gone[offsets[:-1][offsets[:-1] < size]]
            body = data[:size]
            counted = np.append(0, np.cumsum(begins))
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                kept.append(body[a:b][~gone[a:b]].tobytes())
            sizes.append(np.diff(offsets))
            spans.append(np.diff(counted[offsets]))
        return pa.table(
            {
                key: rows.column(key),
                "kept": pa.array(kept, pa.binary()),
                "n_bytes": pa.array(np.concatenate(sizes)),
                "n_spans": pa.array(np.concatenate(spans)),
            }
        )

    return bl.tell(blocks, told, cut, f"`{key}` {kind}, kept binary, n_bytes long, n_spans long")
