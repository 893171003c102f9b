"""Vectorised access to the texts of Arrow batches: whole documents as UTF-8 bytes, words and their hashes.

A word is a maximal run of characters other than space and the control characters 9 to 13.
All of these separators are single bytes, so words can be cut on the bytes of the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_PAD = 16
_LONG = 512  # bytes from which a span is hashed on its own instead of eight bytes at a time
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def mix(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """One 64-bit name for each ordered pair of names."""
    out = left * _A
    out ^= out >> np.uint64(29)
    out += right
    out *= _B
    out ^= out >> np.uint64(32)
    return out


def slices(texts: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: first row, end row, padded bytes, offsets.

    A missing text counts as empty. A text longer than the limit comes alone, whole.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        part = np.zeros(offsets[end] - offsets[at] + _PAD, np.uint8)
        part[:-_PAD] = data[offsets[at] : offsets[end]]
        yield at, end, part, offsets[at : end + 1] - offsets[at]
        at = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of every word, and for each text (plus the end) the index of its first word."""
    inside = ~SEPARATOR[data[: offsets[-1]]]
    inside = np.append(inside, False)
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[offsets[:-1]] = False  # a text never continues the word of the text before it
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after)
    return starts, ends + 1 - starts, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes get equal hashes on every machine."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    out = mix(lengths.astype(np.uint64), eight[starts] & _MASKS[np.minimum(lengths, 8)])
    live, done = np.flatnonzero((lengths > 8) & (lengths <= _LONG)), 8
    while len(live):
        out[live] = mix(out[live], eight[starts[live] + done] & _MASKS[np.minimum(lengths[live] - done, 8)])
        done += 8
        live = live[lengths[live] > done]
    for i in np.flatnonzero(lengths > _LONG):
        digest = hashlib.blake2b(data[starts[i] : starts[i] + lengths[i]], digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word with A-Z lower-cased, and each text's first word index (plus the end)."""
    lowered = LOWER[data]
    starts, lengths, first = words(lowered, offsets)
    return hash_spans(lowered, starts, lengths), first


def shingles(hashes: np.ndarray, first: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words of each text, and each text's first run index (plus the end).

    A text with fewer words has one run, its whole sequence; a text without words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.append(0, np.cumsum(runs))
    at = np.repeat(first[:-1] - begin[:-1], runs) + np.arange(begin[-1])
    have = np.repeat(np.minimum(counts, size), runs)
    out = mix(have.astype(np.uint64), hashes[at]) if len(at) else np.zeros(0, np.uint64)
    padded = np.append(hashes, np.zeros(size, np.uint64))
    for k in range(1, size):
        step = mix(out, padded[at + k])
        out = step if len(have) == 0 or have.min() >= size else np.where(have > k, step, out)
    return out, begin
