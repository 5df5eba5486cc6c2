"""Vectorized word splitting and hashing of Arrow text columns.

Texts are handled as UTF-8 bytes. Separators are ASCII characters, so every byte of a multi-byte
character belongs to a word and byte-wise splitting equals splitting by character. A span of bytes
(or of words) is hashed in constant time from prefix sums of a polynomial modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

#: Text bytes handled at once; splitting and hashing them takes some forty times as much memory. One longer text is handled alone.
SLICE_BYTES = 1 << 19


def separator_table(characters: bytes) -> np.ndarray:
    """Which of the 256 bytes separate words."""
    table = np.zeros(256, bool)
    table[np.frombuffer(characters, np.uint8)] = True
    return table


WHITE_SPACE = separator_table(b" \t\n\v\f\r")
#: All of ASCII but letters and digits.
NOT_ALPHANUMERIC = separator_table(bytes(b for b in range(128) if not chr(b).isalnum()))
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the information of each hash over all of its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(values)), out=out[1:])
    return out


def shifts(sums: np.ndarray) -> np.ndarray:
    """Factors for each place: (sums[end] - sums[start]) * shifts[start] names values[start:end], whatever its place."""
    return _power(_INVERSE, len(sums))


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of values[start:end] for each span, whatever its place."""
    return mix((sums[end] - sums[start]) * shifts(sums)[start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (and the last one ends)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


class Words(NamedTuple):
    """The words of several texts in a row; those of text i are first[i]:first[i + 1]."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray
    sums: np.ndarray

    def text_of(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words_of(texts: pa.Array, separators: np.ndarray, fold_case: bool = False) -> Words:
    """Splits and hashes; a null is a text without words."""
    data, at = text_bytes(texts)
    inside = ~separators[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = np.diff(at) > 0
    heads, tails = at[:-1][full], at[1:][full] - 1
    starts[heads], ends[tails] = inside[heads], inside[tails]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    if fold_case:
        data = _LOWER[data]
    sums = prefix_sums(data)
    return Words(span_hashes(sums, start, end), start, end, np.searchsorted(start, at), data, sums)


def grams_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and where each text's runs start.

    A text of fewer words, but not none, has one run of all its words.
    """
    n = np.diff(words.first)
    runs = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(runs)])
    start = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], runs)
    end = np.minimum(start + size, np.repeat(words.first[1:], runs))
    return span_hashes(prefix_sums(words.hashes), start, end), first


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows again, in batches of at most ``limit`` bytes of text or of one row."""
    for batch in batches:
        size = np.cumsum(np.diff(text_bytes(batch.column(text))[1]))
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(size, (size[row - 1] if row else 0) + limit, "right")))
            yield batch.slice(row, stop - row)
            row = stop


def lists(values: pa.Array | np.ndarray, first: np.ndarray) -> pa.ListArray:
    """One list for each pair of neighbouring bounds in ``first``."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), values if isinstance(values, pa.Array | pa.StructArray) else pa.array(values))


def merged_spans(owners: tuple[np.ndarray, ...], start: np.ndarray, end: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Joins the overlapping and touching spans of each owner, and sorts them.

    ``owners`` has one or more arrays that name the owner of each span together.
    """
    order = np.lexsort((start, *owners[::-1]))
    owners, start, end = [x[order] for x in owners], start[order].astype(np.int64), end[order].astype(np.int64)
    if not len(start):
        return owners, start, end
    group = np.concatenate([[0], np.cumsum(np.any([x[1:] != x[:-1] for x in owners], axis=0))]) << 33
    reach = np.maximum.accumulate(end + group)
    new = np.concatenate([[True], start[1:] + group[1:] > reach[:-1]])
    last = np.append(np.flatnonzero(new)[1:], len(start)) - 1
    return [x[new] for x in owners], start[new], (reach - group)[last]
