"""Counts the tokens of each section of a text by encoding the text once, as a whole.

Encoding sections one by one gives other tokens at their ends than a model sees. Here the places of
the tokens in the whole text are joined with the places of the sections, and a token that crosses
the border of two sections goes to one of them by a stated rule.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm.hashing import lists, slices, text_bytes

#: How the rank files of byte-level BPE vocabularies split a text before they merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "last", "most")


def load_encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file, and the bytes of each token."""
    found = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
    size = np.zeros(max(found.values()) + 1, np.int64)
    size[list(found.values())] = [len(k) for k in found]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=found, special_tokens={}), size


def assign(token_end: np.ndarray, section_end: np.ndarray, rule: str = "most") -> tuple[np.ndarray, np.ndarray]:
    """(section of each token, whether it crosses a border). Both cover the same bytes from 0 on.

    A crossing token goes to the section of its first byte, of its last byte, or to the one that
    holds most of its bytes (the earlier one if equal).
    """
    start = np.concatenate([[0], token_end])[:-1].astype(np.int64)
    first, last = np.searchsorted(section_end, start, "right"), np.searchsorted(section_end, token_end - 1, "right")
    crossing = first != last
    chosen = (last if rule == "last" else first).copy()
    if rule == "most":
        for i in np.flatnonzero(crossing):
            ends = np.minimum(section_end[first[i] : last[i] + 1], token_end[i])
            chosen[i] += np.argmax(np.diff(np.concatenate([[start[i]], ends])))
    return chosen, crossing


def section_tokens(documents: DataFrame, ranks: bytes, rule: str = "most", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each line of each text: ``doc_id``, ``section`` (from 0), ``n_tokens`` and ``n_crossing``.

    ``ranks`` is the content of a rank file. A line ends with its line break. The counts of a text
    add up to its tokens as a whole; ``n_crossing`` counts the section's tokens that reach into
    another one. Null and empty texts have one section without tokens.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def count(batches):
        encoding, size = load_encoding(shared.value)
        for batch in slices(batches, text):
            data, at = text_bytes(batch.column(text))
            breaks = np.flatnonzero(data == 10) + 1
            tokens, crossings, many = [], [], []
            for i, value in enumerate(batch.column(text).to_pylist()):
                own = breaks[np.searchsorted(breaks, at[i], "right") : np.searchsorted(breaks, at[i + 1], "right")] - at[i]
                length = at[i + 1] - at[i]
                sections = own if len(own) and own[-1] == length else np.append(own, length)
                ends = np.cumsum(size[encoding.encode_to_numpy(value, disallowed_special=())]) if value else np.zeros(0, np.int64)
                section, crossing = assign(ends, sections, rule)
                tokens.append(np.bincount(section, minlength=len(sections)))
                crossings.append(np.bincount(section[crossing], minlength=len(sections)))
                many.append(len(sections))
            first = np.concatenate([[0], np.cumsum(many)])
            yield pa.RecordBatch.from_arrays([batch.column(doc_id), *(lists(np.concatenate(x), first) for x in (tokens, crossings))], ["doc_id", "n_tokens", "n_crossing"])

    kind = documents.schema[doc_id].dataType.simpleString()
    counted = documents.select(doc_id, text).mapInArrow(count, f"doc_id {kind}, n_tokens array<long>, n_crossing array<long>")
    return counted.select("doc_id", F.posexplode(F.arrays_zip("n_tokens", "n_crossing")).alias("section", "c")).select("doc_id", "section", "c.n_tokens", "c.n_crossing")
