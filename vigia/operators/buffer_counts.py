"""Counts of points inside the merged 32-gon buffers of units that have several sites.

Where sites stand close together, a point lies in the buffers of very many units, so pairs of points
and units are never made. Points and sites are dealt to blocks of the plane, and a block with many
points is worked through in parts, whose counts add up. Within a part, points are sorted into strips: a
buffer crosses a strip in one interval, whose inner part is counted by its two ends alone. Only the points
near the outline are compared with the buffer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions.geometry import BUFFER_APOTHEM, BUFFER_SEGMENTS, BUFFER_STEP, grid_cell
from vigia.operators.broadcast import broadcast_if_small
from vigia.operators.buffer_join import site_cells
from vigia.sources.tables import stored

#: Side of a block, in radii.
BLOCK = 16
#: Points that a task counts at once.
PART = 1 << 20
#: Sites crossing strips, and points near outlines, that are worked on at once.
STEP = 1 << 19
#: Radii from an outline within which points are compared with it, far above rounding.
MARGIN = 1e-9

_TURN = (np.arange(-BUFFER_SEGMENTS // 2, BUFFER_SEGMENTS // 2 + 1) + 0.5) * BUFFER_STEP
_COS, _SIN = np.cos(_TURN), np.sin(_TURN)
# Half the width of a buffer of radius 1 at the heights of its vertices.
_QUARTER = np.arange(BUFFER_SEGMENTS // 4 + 1) * BUFFER_STEP
_HEIGHT, _WIDTH = np.sin(_QUARTER), np.cos(_QUARTER)


def _inside(dx: np.ndarray, dy: np.ndarray, radius: float) -> np.ndarray:
    """The same test as ``inside_buffer``."""
    side = np.floor(np.arctan2(dy, dx) / BUFFER_STEP).astype(np.int64) + BUFFER_SEGMENTS // 2
    return dx * _COS[side] + dy * _SIN[side] < radius * BUFFER_APOTHEM


def _ranges(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges, and the range that each is from."""
    of = np.repeat(np.arange(len(size)), size)
    return np.arange(len(of)) + np.repeat(start - (np.cumsum(size) - size), size), of


def _cuts(size: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Where to cut a list into pieces of about ``STEP`` by ``size``, without parting equal neighbours of ``group``."""
    piece = np.cumsum(size) // STEP
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    return np.append(first[np.concatenate([[True], piece[first][1:] != piece[first][:-1]])], len(size))


class Strips:
    """The points (``x``, ``y``, number of their kind) of a block, by strip and from west to east."""

    def __init__(self, x: np.ndarray, y: np.ndarray, kind: np.ndarray, kinds: int, west: float, south: float, radius: float):
        # More strips mean fewer points near outlines; with the root of the points in a buffer both cost alike.
        self.slices = int(np.clip(np.sqrt(len(x) * np.pi) / BLOCK, 4, 512))  # of a radius's height twice
        self.west, self.south, self.radius = west, south, radius
        strip = np.clip(np.floor((y - south) / radius * self.slices / 2), 0, self.slices * BLOCK // 2 - 1)
        key = strip * 2 * BLOCK + (x - west) / radius
        order = np.argsort(key)
        self.key, self.x, self.y, self.kind = key[order], x[order], y[order], kind[order]
        self.kinds = kinds
        self.before = np.zeros((kinds, len(x) + 1), np.int32)
        for k in range(kinds):
            np.cumsum(self.kind == k, out=self.before[k, 1:])

    def counts(self, unit: np.ndarray, units: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Points of each kind inside any buffer of each unit. Sites are sorted by ``unit``."""
        found = np.zeros((units, self.kinds), np.int64)
        cuts = _cuts(np.full(len(unit), self.slices + 1), unit)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            self._add(found, unit[a:b], x[a:b], y[a:b])
        return found

    def _add(self, found: np.ndarray, unit: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
        high, last = 2 / self.slices, self.slices * BLOCK // 2 - 1
        east, north = (x - self.west) / self.radius, (y - self.south) / self.radius
        low = np.clip(np.floor((north - 1 - MARGIN) / high), 0, last).astype(np.int64)
        strip, site = _ranges(low, np.clip(np.floor((north + 1 + MARGIN) / high), 0, last).astype(np.int64) - low + 1)
        group = unit[site] * (last + 1) + strip
        order = np.argsort(group, kind="stable")
        strip, site, group = strip[order], site[order], group[order]
        floor = strip * high - north[site]
        near = np.maximum(np.maximum(floor, -floor - high) - MARGIN, 0)
        far = np.maximum(-floor, floor + high) + MARGIN
        wide = np.interp(near, _HEIGHT, _WIDTH) + MARGIN
        narrow = np.where(far < 1, np.interp(far, _HEIGHT, _WIDTH) - MARGIN, -1)
        at = strip * 2 * BLOCK + east[site]
        outer = np.searchsorted(self.key, at - wide), np.searchsorted(self.key, at + wide, "right")
        whole = narrow > 0
        inner = [np.where(whole, np.searchsorted(self.key, at - narrow), outer[1]), np.where(whole, np.searchsorted(self.key, at + narrow, "right"), outer[1])]
        # Intervals of all groups on one line, where those of different groups can't meet.
        shift = group * (len(self.key) + 1)
        order = np.argsort(shift + inner[0], kind="stable")
        since, until = (shift + inner[0])[order], np.maximum.accumulate((shift + inner[1])[order])
        new = np.maximum(since, np.concatenate([[0], until[:-1]]))
        more = until > new
        base, owner = shift[order][more], unit[site][order][more]
        for k in range(self.kinds):
            gain = self.before[k][until[more] - base] - self.before[k][new[more] - base]
            found[:, k] += np.bincount(owner, gain, len(found)).astype(np.int64)
        size = (inner[0] - outer[0]) + (outer[1] - inner[1])
        cuts = _cuts(size, group)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            west, of_west = _ranges(outer[0][a:b], (inner[0] - outer[0])[a:b])
            east_, of_east = _ranges(inner[1][a:b], (outer[1] - inner[1])[a:b])
            point, of = np.concatenate([west, east_]), np.concatenate([of_west, of_east]) + a
            hit = _inside(self.x[point] - x[site[of]], self.y[point] - y[site[of]], self.radius)
            place = np.unique(shift[of[hit]] + point[hit])
            reached = np.searchsorted(since, place, "right") - 1
            place = place[(reached < 0) | (until[reached] <= place)]
            owner, point = place // (len(self.key) + 1) // (last + 1), place % (len(self.key) + 1)
            found += np.bincount(owner * self.kinds + self.kind[point], minlength=found.size).reshape(found.shape)


def merged_buffer_counts(points: DataFrame, sites: DataFrame, unit: str, kind: str, px: str, py: str, sx: str, sy: str, radius: float) -> DataFrame:
    """``unit``, ``kind`` and ``n``: the points of each kind strictly inside any buffer of the unit's sites.

    ``kind`` is a column of the points with few values, such as a year. Only counts above 0 are returned.
    """
    r = float(radius)
    side, cell = BLOCK * r, ["_cell_x", "_cell_y"]
    dealt = points.where(F.col(px).isNotNull() & F.col(py).isNotNull()).select(
        F.col(kind), F.col(px).alias("_x"), F.col(py).alias("_y"), grid_cell(F.col(px), side).alias("_cell_x"), grid_cell(F.col(py), side).alias("_cell_y"))
    centres = stored(site_cells(sites.select(unit, F.col(sx).alias("_x"), F.col(sy).alias("_y")), "_x", "_y", r, side))
    sizes = dealt.groupBy(*cell).agg(F.count("*").alias("_n")).join(centres.select(*cell).distinct(), cell, "left_semi")
    parts = broadcast_if_small(stored(sizes.select(*cell, F.ceil(F.col("_n") / PART).alias("_parts"))))
    dealt = dealt.withColumn("_row", F.monotonically_increasing_id()).join(parts, cell).withColumn("_part", F.col("_row") % F.col("_parts")).drop("_row", "_parts")
    centres = centres.join(parts, cell).withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).drop("_parts")

    def count(key: tuple, own: pa.Table, near: pa.Table) -> pa.Table:
        west, south = (k.as_py() * side for k in key[:2])
        column = lambda t, c: t.column(c).combine_chunks()
        kinds, units = (column(t, c).dictionary_encode(null_encoding="encode") for t, c in ((near, kind), (own, unit)))
        strips = Strips(*(column(near, c).to_numpy() for c in ("_x", "_y")), kinds.indices.to_numpy(), len(kinds.dictionary), west, south, r)
        number = units.indices.to_numpy()
        order = np.argsort(number, kind="stable")
        x, y = (column(own, c).to_numpy()[order] for c in ("_x", "_y"))
        found = strips.counts(number[order].astype(np.int64), len(units.dictionary), x, y)
        i, k = np.nonzero(found)
        return pa.table([units.dictionary.take(pa.array(i)), kinds.dictionary.take(pa.array(k)), pa.array(found[i, k])], [unit, kind, "n"])

    types = [f"`{c}` {df.schema[c].dataType.simpleString()}" for df, c in ((sites, unit), (points, kind))]
    keys = [*cell, "_part"]
    found = centres.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(count, f"{', '.join(types)}, n long")
    return found.groupBy(unit, kind).agg(F.sum("n").alias("n"))
