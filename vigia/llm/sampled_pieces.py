"""Samples several different segmentations of each text into the pieces of a SentencePiece model.

All segmentations of a text form a lattice. A best-first search over it, with Gumbel noise on the
probability of everything below a node, meets complete segmentations in the order of a sample without
replacement: the largest noisy value below a node is known before its edges are, so each path is drawn
straight to its end, and the edges that it leaves aside get values below its own. Pieces never reach over the start of a word, so the lattice is a chain of those of
its words, and each distinct word is worked out once.
"""

from __future__ import annotations

import heapq
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.llm.hashing import lists, mix, prefix_sums, shifts, slices, span_hashes, text_bytes

#: Text bytes worked on at once.
SLICE = 1 << 17
#: Edges of known words that a worker process keeps for later slices and tasks, about 28 bytes each.
KEPT_EDGES = 1_000_000
#: How far below a path's log probability a way to leave it still matters: by e**-40, less than numbers can tell.
HOPELESS = 40.0
SPACE = "▁"
_REST = np.uint64(64 - 20)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


class Pieces(NamedTuple):
    """The pieces by hash, with a space for the mark of a word's start."""

    hashes: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    bytes_first: int
    longest: int
    begun: np.ndarray  # the first piece whose hash begins with these bits, or -1
    alike: int  # pieces whose hashes begin with the same bits, at most
    leads: np.ndarray  # whether a hash that begins with these bits can be of the first bytes of a piece


def load_pieces(model: bytes) -> Pieces:
    """BPE models have the rank of each piece but no probability; a piece weighs 1 / (rank + 10) here."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    some = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
    text = [sp.id_to_piece(i).replace(SPACE, " ").encode() for i in some]
    end = np.cumsum([len(t) for t in text])
    start, sums = np.concatenate([[0], end[:-1]]), prefix_sums(np.frombuffer(b"".join(text), np.uint8))
    hashes = (sums[end] - sums[start]) * shifts(sums)[start] * _SPREAD
    order = np.argsort(hashes)
    weights = np.array([-np.log(10 - sp.get_score(i)) if sp.get_score(i) <= 0 else sp.get_score(i) for i in some])
    begun = np.full(1 << 20, -1, np.int32)
    bits, first, many = np.unique(hashes[order] >> _REST, return_index=True, return_counts=True)
    begun[bits] = first
    leads, size = np.zeros(1 << 20, bool), np.array([len(t) for t in text])
    for n in range(1, size.max() + 1):
        at = (end - size)[size >= n]
        leads[(sums[at + n] - sums[at]) * shifts(sums)[at] * _SPREAD >> _REST] = True
    return Pieces(hashes[order], np.array(some)[order], weights[order], sp.piece_to_id("<0x00>"), int(size.max()), begun, int(many.max()), leads)


class Lattice(NamedTuple):
    """Edges of all distinct words, sorted by the node that they leave, likely ones first; a node is a byte of a word."""

    first: np.ndarray  # of the edges of each node
    piece: np.ndarray
    chance: np.ndarray  # log probability of the edge, given its node
    upto: np.ndarray  # probability of the edge or an earlier one, given its node
    to: np.ndarray  # -1: the word is complete
    node: np.ndarray  # that each edge leaves


def _lattice(data: np.ndarray, sums: np.ndarray, start: np.ndarray, end: np.ndarray, pieces: Pieces) -> tuple[Lattice, np.ndarray]:
    """The lattice, and the first node of each word."""
    length = end - start
    head = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(head - start, length)
    left = np.repeat(end, length) - place
    byte = data[place]
    found, alone = [], np.zeros(len(place), bool)
    width = np.select([byte < 0x80, byte < 0xC0, byte < 0xE0, byte < 0xF0], [1, 0, 2, 3], 4)
    begun = np.flatnonzero(width > 0)
    at = place[begun]
    room, base, shift = left[begun], sums[at], shifts(sums)[at] * _SPREAD
    for n in range(1, pieces.longest + 1):
        fits = room >= n
        begun, room, base, shift = begun[fits], room[fits], base[fits], shift[fits]
        if not len(begun):
            break
        h = (sums[place[begun] + n] - base) * shift
        bits = (h >> _REST).astype(np.int32)
        on = np.flatnonzero(pieces.leads[bits])  # no piece begins with the other ones
        begun, room, base, shift, h = begun[on], room[on], base[on], shift[on], h[on]
        at = pieces.begun[bits[on]]
        likely = np.flatnonzero(at >= 0)
        node, h, at = begun[likely], h[likely], at[likely]
        for _ in range(pieces.alike - 1):
            at += pieces.hashes[at] < h
            np.minimum(at, len(pieces.hashes) - 1, out=at)
        fits = pieces.hashes[at] == h
        node, at = node[fits], at[fits]
        alone[node[width[node] == n]] = True
        found.append((node, np.full(len(node), n), pieces.ids[at], pieces.weights[at]))
    other = np.flatnonzero(~alone)  # characters without a piece of their own are written byte by byte
    found.append((other, np.ones(len(other), np.int64), pieces.bytes_first + byte[other].astype(np.int64), np.full(len(other), -10.0)))
    node, size, piece, weight = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort((left[node] << 32) + (node << 6) + size)  # from the ends of the words to their starts
    node, size, piece, weight = node[order], size[order], piece[order], weight[order]
    rest = left[node]
    total = np.zeros(len(place) + 1)
    bounds = np.append(np.flatnonzero(np.concatenate([[True], rest[1:] != rest[:-1]])), len(rest))
    value = np.empty(len(node))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        own = weight[a:b] + np.where(size[a:b] < rest[a], total[node[a:b] + size[a:b]], 0)
        at = np.flatnonzero(np.concatenate([[True], node[a + 1 : b] != node[a : b - 1]]))
        most = np.maximum.reduceat(own, at)
        many = np.diff(np.append(at, b - a))
        total[node[a:b][at]] = most + np.log(np.add.reduceat(np.exp(own - np.repeat(most, many)), at))
        value[a:b] = own
    chance = value - total[node]
    order = np.argsort((node << 30) + (np.minimum(-chance * 1e5, 2**24 - 1).astype(np.int64) << 6) + size)
    node, chance = node[order], chance[order]
    first = np.concatenate([[0], np.cumsum(np.bincount(node, minlength=len(place)))])
    upto = np.cumsum(np.exp(chance))
    upto -= np.concatenate([[0], upto])[first[node]]
    to = np.where(size[order] == left[node], -1, node + size[order])
    return Lattice(first, piece[order].astype(np.int32), chance, upto, to.astype(np.int32), node.astype(np.int32)), head


class KnownWords:
    """Keeps the lattice of words that occurred repeatedly, since later slices mostly have them too.

    Words are added in place, behind those kept; the next slice writes over words that are not kept.
    """

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.hashes, self.heads = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        none, some = np.zeros(0, np.int32), np.zeros(0)
        self.lattice = Lattice(np.zeros(1, np.int64), none, some, some, none, none)
        self.nodes = self.edges = 0  # that are kept

    def _add(self, more: Lattice, nodes: int, edges: int) -> tuple[int, int]:
        """Writes a lattice behind the first ``nodes`` and ``edges``, and returns how many there are then."""
        size = [nodes + len(more.first), *[edges + len(more.piece)] * 5]
        if any(n > len(x) for n, x in zip(size, self.lattice, strict=True)):
            self.lattice = Lattice(*(np.concatenate([x, np.empty(n + n // 4 - len(x), x.dtype)]) if n > len(x) else x for n, x in zip(size, self.lattice, strict=True)))
        moved = more._replace(first=more.first + edges, to=np.where(more.to < 0, more.to, more.to + np.int32(nodes)), node=more.node + np.int32(nodes))
        for old, new, end in zip(self.lattice, moved, size, strict=True):
            old[end - len(new) : end] = new
        return size[0] - 1, size[1]

    def lattice_of(self, data: np.ndarray, sums: np.ndarray, hashes: np.ndarray, start: np.ndarray, end: np.ndarray, count: np.ndarray) -> tuple[Lattice, np.ndarray]:
        """A lattice that has the words given, which differ and are sorted by hash, and the first node of each."""
        at = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[at] != hashes
        new |= at == len(self.hashes)
        heads = np.append(self.heads, 0)[at]
        nodes, edges = self.nodes, self.edges
        often = (count > 1) | (edges < KEPT_EDGES // 2)
        for keep, some in ((True, new & often), (False, new & ~often)):
            if some.any():
                more, begun = _lattice(data, sums, start[some], end[some], self.pieces)
                heads[some] = begun + nodes
                nodes, edges = self._add(more, nodes, edges)
                if keep and edges <= KEPT_EDGES:
                    self.nodes, self.edges = nodes, edges
                    self.hashes, self.heads = np.insert(self.hashes, at[some], hashes[some]), np.insert(self.heads, at[some], heads[some])
        return self.lattice, heads


@lru_cache(maxsize=1)
def known_words(model: bytes) -> KnownWords:
    """The words that this process knows; a lost one only has to work them out again."""
    return KnownWords(load_pieces(model))


def _uniform(seed: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1 that depend on the arguments alone."""
    return ((mix(seed ^ mix(number.astype(np.uint64) + np.uint64(1))) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def _draw(lattice: Lattice, node: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Draws a way from each node to the end of its word: (number of the word, edge), in order of the words."""
    active, steps, many = np.flatnonzero(node >= 0), [], np.zeros(len(node), np.int64)
    node = node[active]
    while len(active):
        edge, last = lattice.first[node], lattice.first[node + 1] - 1
        chance = _uniform(seed[active], np.array([len(steps) + 1]))
        more = np.flatnonzero((lattice.upto[edge] < chance) & (edge < last))
        while len(more):
            edge[more] += 1
            more = more[(lattice.upto[edge[more]] < chance[more]) & (edge[more] < last[more])]
        steps.append((active, edge))
        many[active] += 1
        node = lattice.to[edge]
        active, node = active[node >= 0], node[node >= 0]
    first, chosen = np.cumsum(many) - many, np.empty(many.sum(), np.int64)
    for k, (word, edge) in enumerate(steps):
        chosen[first[word] + k] = edge
    return np.repeat(np.arange(len(many)), many), chosen


class Path(NamedTuple):
    """A segmentation: its edges, the word of each, and the log probability up to each edge and in the end."""

    edges: np.ndarray
    words: np.ndarray
    before: np.ndarray


def _siblings(lattice: Lattice, paths: list[tuple], seeds: np.ndarray, many: int) -> tuple[np.ndarray, ...]:
    """The most promising ways to leave each path: (number of the path, height, edge of the path, other edge).

    ``paths`` has (path, height, first edge where it may be left) of each. The height of a path is
    its log probability with noise, the largest of all that begin like it.
    """
    spans = [(since, int(np.searchsorted(-p.before[:-1], HOPELESS - p.before[min(since, len(p.edges))]))) for p, _, since in paths]
    flat = lambda x: np.concatenate([np.zeros(0, np.int64), *x])
    size = np.array([max(0, b - a) for a, b in spans], np.int64)
    path = np.repeat(np.arange(len(paths)), size)
    place = flat([np.arange(a, max(a, b)) for a, b in spans])
    own = flat([p.edges[a:b] for (p, _, _), (a, b) in zip(paths, spans, strict=True)])
    before = np.concatenate([np.zeros(0), *(p.before[:-1][a:b] for (p, _, _), (a, b) in zip(paths, spans, strict=True))])
    node = lattice.node[own]
    count = lattice.first[node + 1] - lattice.first[node]
    of = np.repeat(np.arange(len(node)), count)
    number = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    edge = number + lattice.first[node][of]
    aside = edge != own[of]
    edge, of, number = edge[aside], of[aside], number[aside]
    height = np.array([h for _, h, _ in paths])[path[of]]
    reach = before[of] + lattice.chance[edge]
    heights = reach - np.log(np.exp(reach - height) - np.log(_uniform(seeds[path[of]], place[of] * 4096 + number)))
    owner, best = path[of], []
    begun = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])) if len(owner) else np.zeros(0, np.int64)
    size, rest = np.diff(np.append(begun, len(owner))), heights.copy()
    for _ in range(many if len(owner) else 0):  # the highest of each path, time and again
        top = np.flatnonzero((rest == np.repeat(np.maximum.reduceat(rest, begun), size)) & (rest > -np.inf))
        best.append(top)
        rest[top] = -np.inf
    best = np.concatenate([np.zeros(0, np.int64), *best])
    return owner[best], heights[best], place[of[best]], edge[best]


def _sample(texts: pa.Array, seeds: np.ndarray, known: KnownWords, size: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``size`` different (pieces, log probability, inclusion probability)."""
    texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), SPACE, " ")
    nothing, blank = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    texts = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(nothing, texts, blank))
    data, at = text_bytes(texts)
    space = data == 32
    starts = np.zeros(len(data), bool)
    starts[1:] = space[1:] & ~space[:-1]
    starts[at[:-1][np.diff(at) > 0]] = True
    start = np.flatnonzero(starts)
    end = np.append(start[1:], len(data))
    if not len(start):
        return [[(np.zeros(0, np.int64), 0.0, 1.0)] for _ in range(len(texts))]
    sums = prefix_sums(data)
    hashes, some, word, count = np.unique(span_hashes(sums, start, end), return_index=True, return_inverse=True, return_counts=True)
    lattice, head = known.lattice_of(data, sums, hashes, start[some], end[some], count)
    first = np.searchsorted(start, at)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    salt = lambda i, k: mix(np.atleast_1d(seeds[i]) + np.uint64((k + 1) << 32))
    results: list[list] = [[] for _ in range(len(texts))]
    waiting: list[list] = [[] for _ in range(len(texts))]
    # The first path of each text: the noisy value of the whole lattice is its own.
    height = -np.log(-np.log(_uniform(salt(np.arange(len(texts)), 999), np.zeros(len(texts)))))
    begun = [(i, None, height[i], 0, None, None) for i in range(len(texts))]
    for k in range(size):
        node, owner = [], []
        for i, left, *_ in begun:  # the rest of the word that is left half-way, and all later words
            later = first[i] if left is None else left[1] + 1
            own = head[word[later : first[i + 1]]]
            own = own if left is None else np.concatenate([[left[0]], own])
            node.append(own)
            owner.append((later - (left is not None), len(own)))
        if not begun:
            break
        number = np.concatenate([np.arange(a, a + n) for a, n in owner])
        seed = mix(np.repeat(salt(np.array([b[0] for b in begun]), k), [n for _, n in owner]) + number.astype(np.uint64) - first[np.repeat([b[0] for b in begun], [n for _, n in owner])].astype(np.uint64))
        words, edges = _draw(lattice, np.concatenate(node), seed)
        bounds = np.searchsorted(words, np.concatenate([[0], np.cumsum([n for _, n in owner])]))
        drawn = []
        for (i, _, high, since, old, other), a, b in zip(begun, bounds[:-1], bounds[1:], strict=True):
            own, places = edges[a:b], number[words[a:b]]
            if old is not None:
                own, places = np.concatenate([old.edges[: since - 1], [other], own]), np.concatenate([old.words[:since], places])
            path = Path(own, places, np.concatenate([[0], np.cumsum(lattice.chance[own])]))
            results[i].append(path)
            drawn.append((path, high, since))
        of_text = np.array([b[0] for b in begun])
        for j, h, cut, other in zip(*(x.tolist() for x in _siblings(lattice, drawn, salt(of_text, 1000 + k), size)), strict=True):
            heapq.heappush(waiting[of_text[j]], (-h, cut, other, k))
        begun = []
        for i in of_text.tolist() if k + 1 < size else ():
            if waiting[i]:
                h, cut, other, of = heapq.heappop(waiting[i])
                old = results[i][of]
                begun.append((i, (lattice.to[other], int(old.words[cut])), -h, cut + 1, old, other))
    out = []
    for i, found in enumerate(results):
        least = -waiting[i][0][0] if waiting[i] else -np.inf  # the value of the first one not drawn
        out.append([(lattice.piece[p.edges], float(p.before[-1]), float(-np.expm1(-np.exp(min(p.before[-1] - least, 700))))) for p in found])
    return out


def sample_segmentations(documents: DataFrame, model: bytes, size: int = 2, doc_id: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """Up to ``size`` different segmentations of each text, one in each row.

    Returns ``doc_id``, ``sample`` (from 0), ``pieces`` (ids), ``log_prob`` and ``inclusion``, the
    probability that a sample of this size holds the segmentation, given the first one left out. The
    draw depends on the id and the seed alone. ``model`` is the content of a SentencePiece model
    file. A text with fewer segmentations gives all it has; a null or empty text gives one without pieces.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def draw(batches):
        known = known_words(shared.value)
        for batch in slices(batches, "text", SLICE):
            found = _sample(batch.column("text"), batch.column("seed").to_numpy().view(np.uint64), known, size)
            many = np.array([len(x) for x in found])
            flat = [y for x in found for y in x]
            values = np.concatenate([np.zeros(0, np.int64), *(y[0] for y in flat)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(found)), many))), pa.array([k for n in many for k in range(n)], pa.int32()),
                lists(values, np.concatenate([[0], np.cumsum([len(y[0]) for y in flat])])), pa.array([y[1] for y in flat], pa.float64()), pa.array([y[2] for y in flat], pa.float64()),
            ], ["doc_id", "sample", "pieces", "log_prob", "inclusion"])

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(F.lit(seed), doc_id).alias("seed"))
    return rows.mapInArrow(draw, f"doc_id {documents.schema[doc_id].dataType.simpleString()}, sample int, pieces array<int>, log_prob double, inclusion double")


def decode(segmented: DataFrame, model: bytes, pieces: str = "pieces") -> DataFrame:
    """``segmented`` with ``text``, which the pieces stand for; the mark of a word's start becomes a space."""
    shared = segmented.sparkSession.sparkContext.broadcast(model)

    def join(batches):
        sp = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            yield batch.append_column("text", pa.array([sp.decode(x) if x else "" for x in batch.column(pieces).to_pylist()], pa.string()))

    rest = segmented.drop("text")
    return rest.mapInArrow(join, T.StructType([*rest.schema, T.StructField("text", T.StringType())]))
