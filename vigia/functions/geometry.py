"""Planar geometry as native Spark column expressions.

Coordinates are planar degrees (x = longitude, y = latitude), with no projection or earth model.
A point is two double columns; a multipolygon is ``array<array<array<array<double>>>>``
(parts -> rings -> vertices -> [x, y]); the first ring of a part is its shell, the rest are holes.
A buffer of a point is the regular 32-gon whose vertices lie at the radius, at angles k*pi/16.

Everything here stays inside the JVM: regular expressions, ``from_json``, arithmetic and
higher-order array functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

POLYGON_TYPE = "array<array<array<array<double>>>>"

# Buffers have 8 segments per quarter circle, so 32 vertices at angles k * pi / 16.
BUFFER_SEGMENTS = 32
BUFFER_STEP = 2 * math.pi / BUFFER_SEGMENTS
# Area of the 32-gon of radius r is BUFFER_AREA_FACTOR * r^2 (16 * sin(pi / 16)).
BUFFER_AREA_FACTOR = BUFFER_SEGMENTS / 2 * math.sin(BUFFER_STEP)
# Distance from the centre to each edge, per unit radius (cos(pi / 32)).
BUFFER_APOTHEM = math.cos(BUFFER_STEP / 2)
# Square degrees to square metres: the analyses take a degree as 100 km in both directions.
SQ_DEGREE_M2 = 1e10

_NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_polygon_text(text: Column | str) -> Column:
    """WKT ``MULTIPOLYGON`` or ``POLYGON`` text as nested arrays, vertices in text order.

    A plain polygon becomes one part. NULL text stays NULL; any other geometry text raises an
    error when evaluated, so a load cannot silently drop a zone.
    """
    t = F.trim(_col(text))
    upper = F.upper(t)
    body = F.regexp_replace(t, r"^[A-Za-z]+\s*", "")
    body = F.regexp_replace(body, rf"({_NUMBER})\s+({_NUMBER})", "[$1,$2]")
    body = F.translate(body, "()", "[]")
    multi = F.from_json(body, POLYGON_TYPE)
    single = F.from_json(F.concat(F.lit("["), body, F.lit("]")), POLYGON_TYPE)
    parsed = F.when(upper.startswith("MULTIPOLYGON"), multi).when(upper.startswith("POLYGON"), single)
    return F.when(t.isNull(), F.lit(None).cast(POLYGON_TYPE)).otherwise(
        F.when(parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit("not a polygon or multipolygon: "), F.substring(t, 1, 60)))
        )
    )


def point(lon: Column | str, lat: Column | str) -> Column:
    """A point struct (x, y), NULL when either coordinate is NULL."""
    lon, lat = _col(lon), _col(lat)
    return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("x"), lat.alias("y")))


def _ring_area(ring: Column) -> Column:
    """Absolute shoelace area of one ring, relative to its first vertex for precision."""
    n = F.size(ring)
    x0, y0 = ring[0][0], ring[0][1]

    def term(acc, i):
        j = (i + 1) % n
        return acc + ((ring[i][0] - x0) * (ring[j][1] - y0) - (ring[j][0] - x0) * (ring[i][1] - y0))

    return F.abs(F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0), term)) / 2.0


def polygon_area(polygon: Column | str) -> Column:
    """Planar area in square degrees: per part, the shell minus its holes, summed over parts."""

    def part_area(acc, part):
        holes = F.aggregate(F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0))), F.lit(0.0),
                            lambda a, r: a + _ring_area(r))
        return acc + _ring_area(part[0]) - holes

    return F.aggregate(_col(polygon), F.lit(0.0), part_area)


def polygon_edges(polygon: Column | str) -> Column:
    """Every ring edge of a multipolygon as ``struct(x1, y1, x2, y2)``, closing each ring."""

    def ring_edges(ring):
        n = F.size(ring)
        return F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.struct(
                ring[i][0].alias("x1"), ring[i][1].alias("y1"),
                ring[(i + 1) % n][0].alias("x2"), ring[(i + 1) % n][1].alias("y2"),
            ),
        )

    return F.flatten(F.flatten(F.transform(_col(polygon), lambda part: F.transform(part, ring_edges))))


def edge_cross(e: Column, px: Column, py: Column) -> Column:
    """Cross product of the edge direction with the vector from its start to the point."""
    return (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])


def edge_crossed_by_ray(e: Column, px: Column, py: Column) -> Column:
    """Whether the ray from the point towards +x crosses the edge (half-open in y)."""
    spans = (e["y1"] > py) != (e["y2"] > py)
    c = edge_cross(e, px, py)
    return spans & F.when(e["y2"] > e["y1"], c > 0).otherwise(c < 0)


def point_on_edge(e: Column, px: Column, py: Column) -> Column:
    """Whether the point lies exactly on the closed edge segment."""
    return (
        (edge_cross(e, px, py) == 0)
        & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
        & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"]))
    )


def strictly_inside_edges(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd containment over a set of edges, excluding points on any edge.

    Handles holes and multiple parts alike, because every ring's edges take part.
    """
    crossings = F.size(F.filter(edges, lambda e: edge_crossed_by_ray(e, px, py)))
    on_edge = F.exists(edges, lambda e: point_on_edge(e, px, py))
    return ((crossings % 2) == 1) & ~on_edge


def strictly_inside_polygon(polygon: Column | str, px: Column, py: Column) -> Column:
    """Whether the point lies strictly inside the multipolygon (not on an edge, not in a hole)."""
    return strictly_inside_edges(polygon_edges(polygon), px, py)


def inside_buffer(dx: Column, dy: Column, radius: Column | float) -> Column:
    """Whether offset (dx, dy) from a site lies strictly inside its 32-gon buffer.

    The edge facing the offset's direction has its outward normal at the middle of the angular
    sector holding the offset; the point is inside when its projection on that normal is shorter
    than the apothem. Equivalent to testing all 32 half-planes, with one of them.
    """
    r = radius if isinstance(radius, Column) else F.lit(float(radius))
    a = (F.floor(F.atan2(dy, dx) / BUFFER_STEP) + 0.5) * BUFFER_STEP
    return dx * F.cos(a) + dy * F.sin(a) < r * BUFFER_APOTHEM


def buffer_ring(x: Column, y: Column, radius: Column | float) -> Column:
    """The buffer's 33 [x, y] vertices, counter-clockwise from due east, closed."""
    r = radius if isinstance(radius, Column) else F.lit(float(radius))
    return F.transform(
        F.sequence(F.lit(0), F.lit(BUFFER_SEGMENTS)),
        lambda k: F.array(
            x + r * F.cos((k % BUFFER_SEGMENTS) * BUFFER_STEP),
            y + r * F.sin((k % BUFFER_SEGMENTS) * BUFFER_STEP),
        ),
    )


def buffer_area_m2(radius: float) -> float:
    """Area of one buffer in square metres (square degrees times 10^10)."""
    return BUFFER_AREA_FACTOR * radius * radius * SQ_DEGREE_M2


def distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Planar Euclidean distance in degrees."""
    dx, dy = x2 - x1, y2 - y1
    return F.sqrt(dx * dx + dy * dy)


def grid_cell(coord: Column, size: float) -> Column:
    """Index of the grid cell of side ``size`` holding a coordinate."""
    return F.floor(coord / F.lit(float(size))).cast("long")
