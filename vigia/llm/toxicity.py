"""Scores texts for toxicity with a small recurrent network that is trained in numpy.

Each word enters the network as evidence that is counted from labelled texts: for the word as a
whole, for its first characters and for the strongest run of characters in it. A gated recurrent
network reads a window of words in both directions, attention pools its states, and the window with
the highest score gives the score of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from vigia.llm.hashing import NOT_ALPHANUMERIC, Words, slices, span_hashes, words_of

#: Labelled texts of each class that are learned from, at most.
TEXTS_PER_CLASS = 3000
#: Words in a window, and from one window to the next.
WINDOW, STEP = 64, 48
BUCKETS = 1 << 17
STATES = 8
INPUTS = 4


def _units(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words: for each word of the texts its number, and for each distinct one the buckets of the word, its beginning and its runs of four bytes (flat, with the first of each)."""
    _, at, number = np.unique(words.hashes, return_index=True, return_inverse=True)
    start, end = words.start[at], words.end[at]
    many = np.maximum(end - start - 3, 1)
    first = np.cumsum(many) - many
    begin = np.arange(many.sum()) - np.repeat(first - start, many)
    bucket = lambda h, salt: ((h ^ np.uint64(salt * 0x9E3779B9)) % np.uint64(BUCKETS)).astype(np.int64)
    runs = bucket(span_hashes(words.sums, begin, np.minimum(begin + 4, np.repeat(end, many))), 1)
    head = bucket(span_hashes(words.sums, start, np.minimum(start + 5, end)), 2)
    return number, np.stack([bucket(words.hashes[at], 0), head], axis=1), runs, first


def _inputs(words: Words, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of each word, inputs of each distinct word); the last row of inputs is for padding."""
    number, buckets, runs, first = _units(words)
    inputs = np.zeros((len(buckets) + 1, INPUTS), np.float32)
    if len(buckets):
        inputs[:-1, :2] = evidence[buckets]
        inputs[:-1, 2] = np.maximum.reduceat(evidence[runs], first)
        inputs[:-1, 3] = 1
    return number, inputs


def _windows(words: Words, number: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of each window as a row, and the text that it is from; the last window ends with the text."""
    n = np.diff(words.first)
    many = np.where(n > 0, np.ceil(np.maximum(n - WINDOW, 0) / STEP).astype(np.int64) + 1, 0)
    text = np.repeat(np.arange(len(n)), many)
    start = np.minimum((np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)) * STEP, np.maximum(n - WINDOW, 0)[text])
    place = start[:, None] + np.arange(WINDOW)
    inside = place < n[text][:, None]
    return np.where(inside, number[np.where(inside, place + words.first[text][:, None], 0)] if len(number) else padding, padding), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Two gated recurrent layers, one for each direction, under attention pooling."""

    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)
        normal = lambda *shape: (random.standard_normal(shape) * 0.3).astype(np.float32)
        self.p = {f"{k}{d}": normal(n, 3 * STATES) for d in (0, 1) for k, n in (("w", INPUTS), ("u", STATES))}
        self.p |= {"attend": normal(2 * STATES), "out": normal(2 * STATES), "bias": np.zeros(1, np.float32)}

    def _read(self, inputs: np.ndarray, windows: np.ndarray, d: int, record: list | None) -> np.ndarray:
        gates, u = inputs @ self.p[f"w{d}"], self.p[f"u{d}"]
        state = np.zeros((len(windows), STATES), np.float32)
        states = np.empty((WINDOW, len(windows), STATES), np.float32)
        for t in range(WINDOW)[:: -1 if d else 1]:
            given, own = gates[windows[:, t]], state @ u
            zr = _sigmoid(given[:, : 2 * STATES] + own[:, : 2 * STATES])
            z, r = zr[:, :STATES], zr[:, STATES:]
            c = 2 * _sigmoid(2 * (given[:, 2 * STATES :] + r * own[:, 2 * STATES :])) - 1
            if record is not None:
                record.append((t, state, z, r, c, own[:, 2 * STATES :]))
            state = state + z * (c - state)
            states[t] = state
        return states

    def _pool(self, states: np.ndarray, padded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = states @ self.p["attend"]
        weight[padded.T] = -1e9
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        return weight, np.einsum("tn,tnh->nh", weight, states)

    def logits(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """``windows`` has rows of ``inputs``, of which the last stands for no word."""
        states = np.concatenate([self._read(inputs, windows, d, None) for d in (0, 1)], axis=2)
        return self._pool(states, windows == len(inputs) - 1)[1] @ self.p["out"] + self.p["bias"]

    def gradients(self, inputs: np.ndarray, windows: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean loss, and its gradient for each parameter."""
        records: tuple[list, list] = ([], [])
        states = np.concatenate([self._read(inputs, windows, d, records[d]) for d in (0, 1)], axis=2)
        weight, pooled = self._pool(states, windows == len(inputs) - 1)
        logit = pooled @ self.p["out"] + self.p["bias"]
        loss = np.mean(np.logaddexp(0, logit) - labels * logit)
        error = ((_sigmoid(logit) - labels) / len(labels)).astype(np.float32)
        to_pooled = error[:, None] * self.p["out"]
        to_weight = np.einsum("nh,tnh->tn", to_pooled, states)
        to_score = weight * (to_weight - (weight * to_weight).sum(axis=0))
        g = {"out": pooled.T @ error, "bias": error.sum(keepdims=True), "attend": np.einsum("tn,tnh->h", to_score, states)}
        to_states = weight[:, :, None] * to_pooled + to_score[:, :, None] * self.p["attend"]
        for d in (0, 1):
            u, back = self.p[f"u{d}"], np.zeros((len(windows), STATES), np.float32)
            g[f"w{d}"], g[f"u{d}"] = np.zeros_like(self.p[f"w{d}"]), np.zeros_like(u)
            for t, before, z, r, c, own in reversed(records[d]):
                back = back + to_states[t][:, d * STATES : (d + 1) * STATES]
                inner = back * z * (1 - c * c)
                gate_z, gate_r = back * (c - before) * z * (1 - z), inner * own * r * (1 - r)
                through = np.concatenate([gate_z, gate_r, inner * r], axis=1)
                g[f"w{d}"] += inputs[windows[:, t]].T @ np.concatenate([gate_z, gate_r, inner], axis=1)
                g[f"u{d}"] += before.T @ through
                back = back * (1 - z) + through @ u.T
        return float(loss), g

    def fit(self, inputs: np.ndarray, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 256, rate: float = 0.02) -> Network:
        random = np.random.default_rng(2)
        mean, square, step = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2)), None, 0
        mean, square = mean
        for _ in range(epochs):
            order = random.permutation(len(labels))
            for at in range(0, len(order), batch):
                some = order[at : at + batch]
                step += 1
                for k, g in self.gradients(inputs, windows[some], labels[some])[1].items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.p[k] = (self.p[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return self


def _labelled(labels: DataFrame, doc_id: str, label: str) -> dict:
    """Ids and labels of the texts that are learned from: the first of each class by hash."""
    rows = labels.where(F.col(doc_id).isNotNull() & F.col(label).isin(0, 1)).select(doc_id, F.col(label).cast("int").alias("label"))
    return {r[0]: r[1] for k in (0, 1) for r in rows.where(F.col("label") == k).orderBy(F.xxhash64(doc_id), doc_id).limit(TEXTS_PER_CLASS).collect()}


def train(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> tuple[np.ndarray, Network]:
    """(evidence of each bucket, network), learned from at most TEXTS_PER_CLASS labelled texts of each class.

    The evidence is counted from half of these texts, and the network learns from the other half how
    far to trust it. Of each text the network sees the window with the strongest evidence.
    """
    spark = documents.sparkSession
    known = _labelled(labels, doc_id, label)
    kind = to_arrow_type(documents.schema[doc_id].dataType)
    ids = sorted(known)
    shared = spark.sparkContext.broadcast((pa.array(ids, kind), np.array([known[i] for i in ids], np.int64), np.random.default_rng(3).random(len(ids)) < 0.5))

    def chosen(batches, part):
        names, classes, halves = shared.value
        for batch in batches:
            at = pc.index_in(batch.column(doc_id), value_set=names)
            wanted = pc.fill_null(at, -1).to_numpy()
            keep = (wanted >= 0) & (halves[wanted] == part) if len(names) else np.zeros(batch.num_rows, bool)
            if keep.any():
                for piece in slices(iter([batch.filter(pa.array(keep)).append_column("class", pa.array(classes[wanted[keep]]))]), text):
                    yield words_of(piece.column(text), NOT_ALPHANUMERIC, fold_case=True), piece.column("class").to_numpy()

    def count(batches):
        total = np.zeros((2, BUCKETS), np.int64)
        for words, classes in chosen(batches, True):
            number, buckets, runs, first = _units(words)
            size = np.diff(np.append(first, len(runs)))
            for i, c in enumerate(classes):
                own = np.unique(number[words.first[i] : words.first[i + 1]])
                spread = np.repeat(first[own] - (np.cumsum(size[own]) - size[own]), size[own]) + np.arange(size[own].sum())
                total[c, np.unique(np.concatenate([buckets[own].ravel(), runs[spread]]))] += 1
        some = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(x[some]) for x in total)], ["bucket", "clean", "toxic"])

    texts = documents.select(doc_id, text)
    counts = texts.mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket").agg(F.sum("clean"), F.sum("toxic")).toArrow()  # a row for each bucket at most
    of_class = np.array([sum(1 for c, h in zip(shared.value[1], shared.value[2], strict=True) if h and c == k) for k in (0, 1)]) + 1
    evidence = np.zeros(BUCKETS, np.float32)
    clean, toxic = ((counts.column(k + 1).to_numpy() + 1) / of_class[k] for k in (0, 1))
    evidence[counts.column(0).to_numpy()] = np.log(toxic / clean)
    table = spark.sparkContext.broadcast(evidence)

    def strongest(batches):
        for words, classes in chosen(batches, False):
            number, inputs = _inputs(words, table.value)
            windows, of = _windows(words, number, len(inputs) - 1)
            force = np.sort(inputs[:, :3].sum(axis=1)[windows], axis=1)[:, -3:].sum(axis=1)
            best = np.lexsort((force, of))[np.searchsorted(np.sort(of), np.unique(of), "right") - 1]
            yield pa.RecordBatch.from_arrays([pa.array(classes[of[best]]), pa.array([inputs[w].ravel().tolist() for w in windows[best]], pa.list_(pa.float32()))], ["class", "inputs"])

    rows = texts.mapInArrow(strongest, "class long, inputs array<float>").orderBy("class", "inputs").toArrow()  # one window for each text learned from
    network = Network()
    if rows.num_rows:
        inputs = rows.column("inputs").combine_chunks().flatten().to_numpy().reshape(-1, INPUTS)
        windows = np.where(inputs[:, 3] > 0, np.arange(len(inputs)), len(inputs)).reshape(-1, WINDOW)
        network.fit(np.concatenate([inputs, np.zeros((1, INPUTS), np.float32)]), windows, rows.column("class").to_numpy())
    return evidence, network


def score_toxicity(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for each row of ``documents``, the highest of all its windows.

    ``labels`` has ids of texts and 0 or 1 in ``label``; other labels and rows without an id aren't
    learned from. Null and empty texts, and texts without a letter or digit, score 0.
    """
    model = documents.sparkSession.sparkContext.broadcast(train(documents, labels, doc_id, text, label))

    def score(batches):
        evidence, network = model.value
        for batch in slices(batches, text):
            words = words_of(batch.column(text), NOT_ALPHANUMERIC, fold_case=True)
            number, inputs = _inputs(words, evidence)
            windows, of = _windows(words, number, len(inputs) - 1)
            best = np.zeros(batch.num_rows)
            if len(of):
                np.maximum.at(best, of, _sigmoid(network.logits(inputs, windows)).astype(np.float64))
            yield pa.RecordBatch.from_arrays([batch.column(doc_id), pa.array(best)], ["doc_id", "score"])

    return documents.select(doc_id, text).mapInArrow(score, f"doc_id {documents.schema[doc_id].dataType.simpleString()}, score double")
