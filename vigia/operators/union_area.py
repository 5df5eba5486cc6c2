"""Area of the union of 32-gon buffers per group, overlaps counted once.

The area inside a closed outline is the sum of x dy along it, so only the outer edges count: each
buffer edge loses the parts that lie inside other buffers of its group, and what remains is summed.
Buffers are dealt to grid cells together with all that reach theirs, which takes one grouping; a cell
works through its own buffers in blocks, so its memory follows the number of distinct centres in it
and not the number of overlapping pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions.geometry import BUFFER_APOTHEM, BUFFER_SEGMENTS, BUFFER_STEP, SQ_DEGREE_M2, grid_cell

#: Pairs of buffers compared at once.
BLOCK_PAIRS = 2000
#: Offsets across an edge, in radii, below which two edges count as lying on one line.
SAME_LINE = 1e-12

# The buffer of radius 1 around the origin: vertices, edges and outward normals.
_ANGLES = np.arange(BUFFER_SEGMENTS) * BUFFER_STEP
_VERTICES = np.stack([np.cos(_ANGLES), np.sin(_ANGLES)], axis=1)
_EDGES = np.roll(_VERTICES, -1, axis=0) - _VERTICES
_NORMALS = np.stack([np.cos(_ANGLES + BUFFER_STEP / 2), np.sin(_ANGLES + BUFFER_STEP / 2)], axis=1)
# How fast the way along edge k (columns) nears side j (rows), and how far from it the edge begins.
_SPEED = _NORMALS @ _EDGES.T
_ROOM = BUFFER_APOTHEM - _NORMALS @ _VERTICES.T
_SAME = np.eye(BUFFER_SEGMENTS, dtype=bool)
_PARALLEL = _SAME | np.roll(_SAME, BUFFER_SEGMENTS // 2, axis=0)
_SAFE = np.where(_PARALLEL, 1.0, _SPEED)


def _hidden(offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The part (from, to) of each edge of a buffer that another one hides, whose centre is ``offset`` radii away.

    Of two edges on one line, the buffer with the smaller centre keeps what they share.
    """
    across = offset @ _NORMALS.T
    limit = (_ROOM + across[:, :, None]) / _SAFE
    until = np.where(~_PARALLEL & (_SPEED > 0), limit, 1.0).min(axis=1)
    since = np.where(~_PARALLEL & (_SPEED < 0), limit, 0.0).max(axis=1)
    smaller = (offset[:, 0] < 0) | ((offset[:, 0] == 0) & (offset[:, 1] < 0))
    behind = np.where(np.abs(across) <= SAME_LINE, smaller[:, None], across > 0)
    behind &= across < 2 * BUFFER_APOTHEM
    return np.clip(since, 0, 1), np.where(behind, np.clip(until, 0, 1), 0.0)


def _outline(own: np.ndarray, near: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """For each buffer of ``own``, in radii: x dy and dy along its outer edges, with x from its centre."""
    i, j = np.nonzero(np.abs(near[None, :, :] - own[:, None, :]).max(axis=2) < 2 * radius)
    offset = (near[j] - own[i]) / radius
    other = offset.any(axis=1)
    offset = offset[other]
    pieces = [_hidden(offset[a : a + BLOCK_PAIRS]) for a in range(0, max(len(offset), 1), BLOCK_PAIRS)]
    since, until = (np.concatenate(x) for x in zip(*pieces, strict=True))
    edge = (i[other][:, None] * BUFFER_SEGMENTS + np.arange(BUFFER_SEGMENTS)).ravel()
    since, until = since.ravel(), until.ravel()
    hidden = until > since
    edge, since, until = edge[hidden], since[hidden], until[hidden]
    order = np.lexsort((since, edge))
    edge, since, until = edge[order], since[order], until[order]
    reach = np.maximum.accumulate(until + 2 * edge) - 2 * edge if len(edge) else until
    since[1:] = np.maximum(since[1:], np.where(edge[1:] == edge[:-1], reach[:-1], 0))
    share = np.maximum(until - since, 0)
    k = edge % BUFFER_SEGMENTS
    dy = _EDGES[k, 1] * share
    x_dy = (_VERTICES[k, 0] + _EDGES[k, 0] * (since + until) / 2) * dy
    whole = ((_VERTICES[:, 0] + _EDGES[:, 0] / 2) * _EDGES[:, 1]).sum()
    total = lambda values: np.bincount(edge // BUFFER_SEGMENTS, values, len(own))
    return whole - total(x_dy), -total(dy)


def union_area(sites: DataFrame, keys: list[str], sx: str, sy: str, radius: float) -> DataFrame:
    """Per group of ``keys``: ``union_area_m2``, the area of the union of its sites' buffers.

    Sites without coordinates are ignored; coincident centres count once. Groups with no located
    site are absent.
    """
    r = float(radius)
    size = 4 * r
    reach = lambda c: F.explode(F.sequence(grid_cell(F.col(c) - 2 * r, size), grid_cell(F.col(c) + 2 * r, size)))
    located = sites.where(F.col(sx).isNotNull() & F.col(sy).isNotNull()).select(*keys, F.col(sx).alias("_x"), F.col(sy).alias("_y"))
    cells = located.select("*", reach("_x").alias("_cell_x")).select("*", reach("_y").alias("_cell_y"))
    cells = cells.groupBy(*keys, "_cell_x", "_cell_y").agg(F.collect_set(F.struct("_x", "_y")).alias("_near"))

    def outlines(batches):
        for batch in batches:
            sums = []
            for cell_x, cell_y, centres in zip(batch.column("_cell_x").to_pylist(), batch.column("_cell_y").to_pylist(), batch.column("_near"), strict=True):
                near = np.stack([centres.values.field(c).to_numpy() for c in ("_x", "_y")], axis=1)
                own = near[(np.floor(near / size) == (cell_x, cell_y)).all(axis=1)]
                found = np.zeros(5)
                step = max(1, BLOCK_PAIRS // len(near))
                for a in range(0, len(own), step):
                    block = own[a : a + step]
                    x_dy, dy = _outline(block, near, r)
                    found += x_dy.sum() * r * r, (block[:, 0] * dy).sum() * r, dy.sum() * r, block[:, 0].sum(), len(block)
                sums.append(found)
            columns = [pa.array(c) for c in np.array(sums).reshape(-1, 5).T]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keys), *columns], [*keys, "_local", "_moved", "_dy", "_sum_x", "_n"])

    kinds = ", ".join(f"`{c}` {located.schema[c].dataType.simpleString()}" for c in keys)
    parts = cells.mapInArrow(outlines, f"{kinds}, _local double, _moved double, _dy double, _sum_x double, _n double")
    total = parts.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("_local", "_moved", "_dy", "_sum_x", "_n")))
    # dy sums up to zero but for rounding; taking x from the middle of the group keeps that small.
    area = F.col("_local") + F.col("_moved") - F.col("_sum_x") / F.col("_n") * F.col("_dy")
    return total.select(*keys, (area * SQ_DEGREE_M2).alias("union_area_m2"))
