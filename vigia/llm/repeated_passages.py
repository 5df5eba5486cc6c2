"""Finds long passages that several documents share, by sparse suffix arrays: all of them, exactly.

Suffixes are kept only where a run of words has the least hash of all runs in some window of LEAST
words; equal windows choose equal places. The kept suffixes are sorted by the words from there on
and compared with their neighbours, which shows how far each one matches to the right. What is left
is sorted by the words before, read backwards, which shows how far it matches to the left. Windows
within both matches are then looked up in the other documents, as the two neighbours may differ.
Equal surroundings are sorted as one, so a passage that very many documents hold costs little more
than one that two hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm.hashing import NOT_ALPHANUMERIC, grams_of, lists, merged_spans, prefix_sums, slices, span_hashes, text_bytes, words_of
from vigia.sources.tables import stored

#: Words of a passage, at least, and of a window.
LEAST = 50
#: Words of the runs that name windows.
RUN = 16
#: Runs of a window.
AROUND = LEAST - RUN + 1
_BITS = np.uint64(28)


def _stretches(runs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stretches of windows with the same least run begin, and where those runs are."""
    keys = (runs >> _BITS << _BITS) | np.arange(len(runs), dtype=np.uint64)
    width = 1
    while width < AROUND:  # keys[i] becomes the least of the window that begins at i
        step = min(width, AROUND - width)
        keys = np.minimum(keys[:-step], keys[step:]) if len(keys) > step else keys[:0]
        width += step
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(keys)]
    windows = np.flatnonzero(first[1:][text] - np.arange(len(keys)) >= AROUND)
    chosen = (keys[windows] & ((np.uint64(1) << _BITS) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(windows), bool)
    new[1:] = chosen[1:] != chosen[:-1]
    return windows[new], chosen[new]


def _documents(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """For each document of LEAST words or more: the hashes of its words, its stretches and their least runs."""

    def keep(batches):
        for batch in slices(batches, text):
            words = words_of(batch.column(text), NOT_ALPHANUMERIC, fold_case=True)
            long = np.flatnonzero(np.diff(words.first) >= LEAST)
            if not len(long):
                continue
            runs, first = grams_of(words, RUN)
            at, chosen = _stretches(runs, first)
            kept = np.searchsorted(at, first)
            short = words.hashes.astype(np.uint32).view(np.int32)
            places = (at - first[np.searchsorted(first, at, "right") - 1]).astype(np.int32)
            columns = [lists(short, words.first), lists(places, kept), lists((chosen - at).astype(np.int8), kept), lists(runs[chosen].view(np.int64), kept)]
            long = pa.array(long)
            yield pa.RecordBatch.from_arrays([batch.column(doc_id).take(long), *(x.take(long) for x in columns)], ["id", "words", "at", "lead", "runs"])

    kind = documents.schema[doc_id].dataType.simpleString()
    kept = documents.select(doc_id, text).where(F.col(doc_id).isNotNull()).mapInArrow(keep, f"id {kind}, words array<int>, at array<int>, lead array<tinyint>, runs array<long>")
    return kept.withColumn("row", F.monotonically_increasing_id())


def _ranges(start: np.ndarray, size: np.ndarray, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The places start, start + step, ... of all ranges in a row, and where each range begins among them."""
    first = np.concatenate([[0], np.cumsum(size)])
    return np.repeat(start, size) + step * (np.arange(first[-1]) - np.repeat(first[:-1], size)), first


def _binary(words: np.ndarray, first: np.ndarray) -> pa.Array:
    """Words of four bytes each as one value for each pair of neighbouring bounds."""
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer((4 * first).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(words))])


def _suffixes(batches):
    """One row for each stretch in ``found``: its place, a hash of its words, and the words from its least run on and before it.

    The latter go backwards. Of equal stretches in a batch only the first one carries words.
    """
    for batch in batches:
        for a in range(0, batch.num_rows, 200):
            part = batch.slice(a, 200)
            bounds = lambda k, part=part: np.concatenate([[0], np.cumsum(part.column(k).value_lengths())]).astype(np.int64)
            words, first = part.column("words").flatten().to_numpy(), bounds("words")
            number = lambda k, part=part: np.repeat(np.arange(part.num_rows), part.column(k).value_lengths())
            begin = part.column("at").flatten().to_numpy() + first[number("at")]
            row, at = number("found"), part.column("found").flatten().to_numpy()
            start = at + first[row]
            place = np.searchsorted(begin, start)
            end = np.minimum(np.append(begin, len(words))[place + 1] + LEAST - 1, first[row + 1])
            middle = start + part.column("lead").flatten().to_numpy()[place]
            whole = span_hashes(prefix_sums(words.view(np.uint32)), start, end).view(np.int64)
            new = np.zeros(len(whole), np.int64)
            new[np.unique(whole, return_index=True)[1]] = 1
            after, before = _ranges(middle, (end - middle) * new), _ranges(middle - 1, (middle - start) * new, -1)
            columns = [part.column("id").take(pa.array(row)), part.column("row").take(pa.array(row)), pa.array(at), pa.array(whole)]
            yield pa.RecordBatch.from_arrays([*columns, *(_binary(words[x], y) for x, y in (after, before))], ["id", "row", "at", "whole", "after", "before"])


def _padded(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of each value in a row of their own, filled up with zeros, and their number."""
    _, offsets, data = values.buffers()
    at = np.frombuffer(offsets, np.int32)[values.offset : values.offset + len(values) + 1]
    size = np.diff(at).astype(np.int64) // 4
    table = np.zeros((len(values), LEAST), np.uint32)
    if size.any():
        table[np.arange(LEAST) < size[:, None]] = np.frombuffer(data, np.uint8)[at[0] : at[-1]].view(np.uint32)
    return table, size


def _compare(side: str, match: str):
    """Adds to sorted suffixes how many words of ``side`` the one before or after has too.

    The first and the last of a partition have a neighbour elsewhere and count as matched in full, as
    does what several documents hold.
    """

    def compare(batches):
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            inner = held is not None
            rows = pa.Table.from_batches([held.drop_columns([match]), batch] if inner else [batch]).combine_chunks().to_batches()[0]
            words, size = _padded(rows.column(side))
            same = np.cumprod(words[1:] == words[:-1], axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
            common = np.concatenate([[held.column(match)[0].as_py() if inner else LEAST], same, [0]])
            found = np.minimum(np.maximum(common[:-1], common[1:]), size)
            several = pc.not_equal(rows.column("least"), rows.column("most")).to_numpy(zero_copy_only=False)
            rows = rows.append_column(match, pa.array(np.where(several, size, found).astype(np.int32)))
            yield rows.slice(0, rows.num_rows - 1)
            held = rows.slice(rows.num_rows - 1)
        if held is not None:
            yield held.set_column(held.schema.get_field_index(match), match, pa.array(_padded(held.column(side))[1].astype(np.int32)))

    return compare


def _neighbours(suffixes: DataFrame, side: str, other: str, match: str) -> DataFrame:
    """Sorts suffixes over all tasks by ``side`` and adds the length of their matches as ``match``."""
    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in suffixes.schema)
    return suffixes.repartitionByRange(side, other).sortWithinPartitions(side, other).mapInArrow(_compare(side, match), f"{kind}, {match} int")


def _windows(batches):
    """One row for each window within the matches of a suffix: its place in the stretch and a hash of its words."""
    for batch in batches:
        for a in range(0, batch.num_rows, 10000):
            part = batch.slice(a, 10000)
            (after, _), (before, lead) = _padded(part.column("after")), _padded(part.column("before"))
            left, right = (part.column(k).to_numpy().astype(np.int64) for k in ("left", "right"))
            # The words of each suffix in their order, with its least run at LEAST.
            sums = prefix_sums(np.concatenate([before[:, ::-1], after], axis=1).ravel())
            row = np.repeat(np.arange(part.num_rows), left + right - LEAST + 1)
            shift, _ = _ranges(-left, left + right - LEAST + 1)
            start = 2 * LEAST * row + LEAST + shift
            chosen = pa.array(row)
            columns = [part.column(k).take(chosen) for k in ("whole", "least", "most")]
            window = span_hashes(sums, start, start + LEAST).view(np.int64)
            yield pa.RecordBatch.from_arrays([*columns, pa.array((lead[row] + shift).astype(np.int32)), pa.array(window)], ["whole", "least", "most", "place", "window"])


def repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that share passages of LEAST words or more with other documents.

    Words are runs of letters and digits, whatever their case. Returns ``doc_id``, ``n_words``,
    ``passages`` (all shared passages) and ``copies`` (those that a document with a smaller id
    has too), each an array of (start, end) in words. Null, empty and shorter texts share nothing,
    and rows without an id are left out. A passage that one document repeats by itself doesn't count.
    """
    kept = stored(_documents(documents, doc_id, text))
    single = kept.select("row", F.explode(F.arrays_zip("runs", "at")).alias("s")).select("row", F.col("s.runs").alias("run"), F.col("s.at").alias("at"))
    # Small tables are stored before they are joined, so that Spark can split the join where a key is frequent.
    repeated = stored(single.groupBy("run").agg(F.min("row").alias("one"), F.max("row").alias("other")).where("one <> other").select("run"))
    found = single.join(repeated, "run").groupBy("row").agg(F.collect_list("at").alias("found"))
    kind = documents.schema[doc_id].dataType.simpleString()
    stretches = stored(kept.select("id", "row", "words", "at", "lead").join(found, "row").mapInArrow(_suffixes, f"id {kind}, row long, at int, whole long, after binary, before binary"))
    suffixes = stretches.groupBy("whole").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.max("after").alias("after"), F.max("before").alias("before"))
    to_right = _neighbours(suffixes, "after", "before", "right").where(F.col("right") + F.length("before") / 4 >= LEAST)
    matched = _neighbours(to_right, "before", "after", "left").where(F.col("left") + F.col("right") >= LEAST)
    windows = stored(matched.mapInArrow(_windows, f"whole long, least {kind}, most {kind}, place int, window long"))
    shared = stored(windows.groupBy("window").agg(F.min("least").alias("least"), F.max("most").alias("most")).where("least <> most").select("window", "least"))
    held = stored(windows.select("whole", "place", "window").join(shared, "window").groupBy("whole").agg(F.collect_list(F.struct("place", "least")).alias("held")))
    span = lambda x: F.struct((F.col("at") + x["place"]).alias("start"), (F.col("at") + x["place"] + LEAST).alias("end"))
    spans = stretches.select("id", "row", "at", "whole").join(held, "whole").select("row", F.transform("held", span).alias("passages"), F.transform(F.filter("held", lambda x: x["least"] < F.col("id")), span).alias("copies"))
    spans = spans.mapInArrow(_merge, spans.schema).groupBy("row").agg(*(F.flatten(F.collect_list(k)).alias(k) for k in ("passages", "copies")))
    spanned = spans.join(kept.select("row", F.col("id").alias("doc_id"), F.size("words").cast("long").alias("n_words")), "row").select("doc_id", "n_words", "passages", "copies")
    return spanned.mapInArrow(_merge, spanned.schema)


def _merge(batches):
    """Joins the overlapping and touching spans of each row; other columns stay."""
    for batch in batches:
        for k in ("passages", "copies"):
            lengths, spans = batch.column(k).value_lengths().to_numpy(), batch.column(k).flatten()
            (row,), start, end = merged_spans((np.repeat(np.arange(len(lengths)), lengths),), spans.field("start").to_numpy(), spans.field("end").to_numpy())
            values = pa.StructArray.from_arrays([pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], ["start", "end"])
            batch = batch.set_column(batch.schema.get_field_index(k), k, lists(values, np.searchsorted(row, np.arange(batch.num_rows + 1))))
        yield batch


def without_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the passages that a document with a smaller id has too.

    All columns are kept. A document of which no word remains is dropped; all others stay.
    """
    found = repeated_passages(documents, doc_id, text).where("size(copies) > 0").select(F.col("doc_id").alias("_id"), F.col("copies").alias("_copies"))
    joined = documents.join(found, documents[doc_id] == found["_id"], "left").drop("_id")

    def cut(batches):
        for batch in slices(batches, text):
            copies, texts = batch.column("_copies"), batch.column(text)
            words = words_of(texts, NOT_ALPHANUMERIC, fold_case=True)
            data, at = text_bytes(texts)
            new = texts.to_pylist()
            stay = np.ones(batch.num_rows, bool)
            for i in np.flatnonzero(copies.is_valid().to_numpy(zero_copy_only=False)):
                begin, pieces, left = at[i], [], words.first[i + 1] - words.first[i]
                for span in copies[i].as_py():
                    a, b = words.first[i] + span["start"], words.first[i] + span["end"] - 1
                    pieces.append(data[begin : words.start[a]].tobytes())
                    begin, left = words.end[b], left - (b - a + 1)
                new[i] = b"".join([*pieces, data[begin : at[i + 1]].tobytes()]).decode()
                stay[i] = left > 0
            batch = batch.set_column(batch.schema.get_field_index(text), text, pa.array(new, texts.type)).drop_columns(["_copies"])
            yield batch.filter(pa.array(stay))

    return joined.mapInArrow(cut, documents.schema)
