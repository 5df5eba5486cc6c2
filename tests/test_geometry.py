"""Edge cases of the spatial operators, with hand-computed answers."""

import itertools
import math
import random

import numpy as np
import pytest

from vigia.functions.geometry import BUFFER_SEGMENTS, BUFFER_STEP, buffer_area_m2, parse_polygon_text, polygon_area
from vigia.operators import buffer_counts
from vigia.operators.buffer_counts import merged_buffer_counts
from vigia.operators.buffer_join import buffer_join, merged_buffer_join
from vigia.operators.polygon_join import polygon_join, zone_cover
from vigia.operators.union_area import union_area

SQUARE_WITH_HOLE = "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))"


def zones(spark, rows):
    df = spark.createDataFrame(rows, "zone string, wkt string")
    return df.select("zone", parse_polygon_text("wkt").alias("polygon"))


def inside_pairs(spark, zone_rows, points, cell=0.5):
    pts = spark.createDataFrame(points, "pid int, x double, y double")
    z = zones(spark, zone_rows)
    out = polygon_join(pts, None, "x", "y", cover=zone_cover(z, cell_size=cell), cell_size=cell)
    return sorted((r.pid, r.zone) for r in out.collect())


def test_square_with_hole(spark):
    points = [(1, 3.0, 3.0), (2, 3.0, 1.0), (3, 1.5, 1.5), (4, 4.0, 2.0), (5, 0.0, 0.0), (6, 1.0, 1.5)]
    assert inside_pairs(spark, [("sq", SQUARE_WITH_HOLE)], points) == [(1, "sq"), (2, "sq")]


@pytest.mark.parametrize("cell", [0.3, 0.5, 1.0, 7.0])
def test_result_does_not_depend_on_cell_size(spark, cell):
    points = [(i, 0.37 * i % 4.2, 0.53 * i % 4.1) for i in range(60)]
    expected = inside_pairs(spark, [("sq", SQUARE_WITH_HOLE)], points, cell=0.5)
    assert inside_pairs(spark, [("sq", SQUARE_WITH_HOLE)], points, cell=cell) == expected


def test_shared_edge_and_overlap(spark):
    rows = [
        ("left", "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))"),
        ("right", "POLYGON ((2 0, 4 0, 4 2, 2 2, 2 0))"),
        ("big", "MULTIPOLYGON (((1 -1, 3 -1, 3 1, 1 1, 1 -1)))"),
    ]
    points = [(1, 2.0, 1.5), (2, 1.5, 0.5), (3, 2.5, 0.5)]
    assert inside_pairs(spark, rows, points) == [(2, "big"), (2, "left"), (3, "big"), (3, "right")]


def test_hole_filled_by_another_part(spark):
    rows = [("ring", SQUARE_WITH_HOLE), ("island", "MULTIPOLYGON (((5 5, 6 5, 6 6, 5 6, 5 5)), ((1 1, 2 1, 2 2, 1 2, 1 1)))")]
    points = [(1, 1.5, 1.5), (2, 5.5, 5.5), (3, 3.0, 3.0)]
    assert inside_pairs(spark, rows, points) == [(1, "island"), (2, "island"), (3, "ring")]


def test_left_join_keeps_points_outside(spark):
    pts = spark.createDataFrame([(1, 3.0, 3.0), (2, 9.0, 9.0), (3, None, None)], "pid int, x double, y double")
    z = zones(spark, [("sq", SQUARE_WITH_HOLE)])
    out = polygon_join(pts, None, "x", "y", how="left", cover=zone_cover(z))
    assert sorted((r.pid, r.zone) for r in out.collect()) == [(1, "sq"), (2, None), (3, None)]


def test_area_shell_minus_hole(spark):
    z = zones(spark, [("sq", SQUARE_WITH_HOLE)])
    assert z.select(polygon_area("polygon")).first()[0] == pytest.approx(15.0)


def test_non_polygon_text_fails(spark):
    z = zones(spark, [("p", "POINT (1 2)")])
    with pytest.raises(Exception):
        z.collect()


def test_plain_polygon_becomes_one_part(spark):
    z = zones(spark, [("sq", SQUARE_WITH_HOLE)])
    poly = z.first().polygon
    assert len(poly) == 1 and len(poly[0]) == 2 and poly[0][1][0] == [1.0, 1.0]


def test_buffer_is_a_32_gon(spark):
    # Radius 1: distance 0.998 lies inside towards a vertex (angle 0) but outside towards the
    # middle of an edge (angle pi/32), where the polygon reaches only cos(pi/32) = 0.99518.
    pts = spark.createDataFrame(
        [(1, 0.998, 0.0), (2, 0.998 * math.cos(BUFFER_STEP / 2), 0.998 * math.sin(BUFFER_STEP / 2)), (3, 0.99, 0.0)],
        "pid int, x double, y double",
    )
    sites = spark.createDataFrame([("s", 0.0, 0.0)], "site string, sx double, sy double")
    hits = buffer_join(pts, sites, "x", "y", "sx", "sy", 1.0)
    assert sorted(r.pid for r in hits.collect()) == [1, 3]


def test_overlapping_buffers_each_count(spark):
    pts = spark.createDataFrame([(1, 0.5, 0.0)], "pid int, x double, y double")
    sites = spark.createDataFrame([("a", 0.0, 0.0), ("b", 1.0, 0.0), ("c", 5.0, 5.0)], "site string, sx double, sy double")
    hits = buffer_join(pts, sites, "x", "y", "sx", "sy", 1.0)
    assert sorted(r.site for r in hits.collect()) == ["a", "b"]


def test_buffer_area():
    assert buffer_area_m2(0.001) == pytest.approx(31214.45152258052, rel=1e-12)
    assert buffer_area_m2(0.005) == pytest.approx(780361.288064513, rel=1e-12)


def test_union_area_known_values(spark):
    rows = [("one", 0.3, 0.2), ("one", 0.3, 0.2), ("two", 0.0, 0.0), ("two", 1.5, 0.0)]
    rows += [("five", 1.5 * i, 0.0) for i in range(5)]
    rows += [("none", None, None)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r.g: r.union_area_m2 / 1e10 for r in union_area(df, ["g"], "x", "y", 1.0).collect()}
    assert set(got) == {"one", "two", "five"}
    assert got["one"] == pytest.approx(3.121445152, abs=1e-9)
    assert got["two"] == pytest.approx(5.799004398, abs=1e-9)
    assert got["five"] == pytest.approx(13.831682134, abs=1e-9)


def test_union_area_null_group_key(spark):
    df = spark.createDataFrame([(None, 0.0, 0.0), ("a", 0.0, 0.0)], "g string, x double, y double")
    got = sorted((r.g or "", round(r.union_area_m2 / 1e10, 9)) for r in union_area(df, ["g"], "x", "y", 1.0).collect())
    assert got == [("", 3.121445152), ("a", 3.121445152)]


def test_merged_buffers_take_each_point_once(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.5, 0.0), (3, 9.0, 9.0), (4, None, 0.0)], "pid int, x double, y double")
    sites = spark.createDataFrame([("u", 0.0, 0.5), ("u", 0.5, 0.0), ("v", 1.0, 0.0), ("v", None, None)], "unit string, sx double, sy double")
    found = merged_buffer_join(pts, sites, "unit", "x", "y", "sx", "sy", 1.2)
    assert sorted((r.unit, r.pid) for r in found.collect()) == [("u", 1), ("u", 2), ("v", 1), ("v", 2)]


def test_merged_buffer_counts_match_the_pairs(spark, monkeypatch):
    monkeypatch.setattr(buffer_counts, "PART", 700)
    monkeypatch.setattr(buffer_counts, "STEP", 500)
    rnd = random.Random(5)
    # Some points stand at one place, some on corners of a buffer and some at its centre.
    points = [(2000 + i % 3, rnd.gauss(0, 4), rnd.gauss(0, 4)) for i in range(3000)] + [(2001, 1.0, 1.0)] * 900
    points += [(2002, 3.0 + math.cos(k * BUFFER_STEP), 2.0 + math.sin(k * BUFFER_STEP)) for k in range(32)] + [(2000, 3.0, 2.0), (None, 3.0, 2.0), (2000, None, 2.0)]
    sites = [(f"u{i % 30}", rnd.gauss(0, 3), rnd.gauss(0, 3)) for i in range(120)] + [("u1", 3.0, 2.0), ("u1", 3.2, 2.0), ("far", 90.0, 90.0), ("u1", None, 0.0)]
    pts, units = spark.createDataFrame(points, "year int, x double, y double"), spark.createDataFrame(sites, "unit string, sx double, sy double")
    args = ("x", "y", "sx", "sy", 1.0)
    found = {(r.unit, r.year): r.n for r in merged_buffer_counts(pts, units, "unit", "year", *args).collect()}
    pairs = merged_buffer_join(pts, units, "unit", *args).groupBy("unit", "year").count().collect()
    assert found == {(r.unit, r.year): r["count"] for r in pairs}


def _gon(cx, cy, r):
    return [(cx + r * math.cos(k * BUFFER_STEP), cy + r * math.sin(k * BUFFER_STEP)) for k in range(BUFFER_SEGMENTS)]


def _clip(subject, clipper):
    """Intersection of two convex counter-clockwise polygons (Sutherland-Hodgman)."""
    out = subject
    for i in range(len(clipper)):
        (ax, ay), (bx, by) = clipper[i], clipper[(i + 1) % len(clipper)]
        side = lambda p: (bx - ax) * (p[1] - ay) - (by - ay) * (p[0] - ax)
        src, out = out, []
        for j in range(len(src)):
            p, q = src[j], src[(j + 1) % len(src)]
            sp, sq = side(p), side(q)
            if sp >= 0:
                out.append(p)
            if (sp >= 0) != (sq >= 0):
                t = sp / (sp - sq)
                out.append((p[0] + t * (q[0] - p[0]), p[1] + t * (q[1] - p[1])))
        if not out:
            return []
    return out


def _shoelace(poly):
    return abs(sum(poly[i][0] * poly[(i + 1) % len(poly)][1] - poly[(i + 1) % len(poly)][0] * poly[i][1]
                   for i in range(len(poly)))) / 2 if len(poly) >= 3 else 0.0


def _union_by_inclusion_exclusion(centres, r):
    """Exact union area of convex 32-gons: alternating sum of the areas of all intersections."""
    # Area does not change under translation; moving the first centre to the origin keeps the
    # shoelace sums free of cancellation against large coordinates.
    ox, oy = centres[0]
    gons = [_gon(x - ox, y - oy, r) for x, y in sorted(set(centres))]
    total = 0.0
    for size in range(1, len(gons) + 1):
        for subset in itertools.combinations(gons, size):
            inter = subset[0]
            for g in subset[1:]:
                inter = _clip(inter, g)
                if not inter:
                    break
            total += (-1) ** (size + 1) * _shoelace(inter)
    return total


def test_union_area_matches_brute_force(spark):
    """Random clusters of up to six buffers (centres made up for the test, some repeated, some
    without coordinates) against inclusion-exclusion over exact convex intersections."""
    rng = random.Random(7)
    r = 0.001
    rows, expected = [], {}
    for g in range(12):
        n = rng.randint(1, 6)
        bx, by = -58.4 + rng.uniform(-0.05, 0.05), -34.6 + rng.uniform(-0.05, 0.05)
        centres = [(bx + rng.uniform(-0.002, 0.002), by + rng.uniform(-0.002, 0.002)) for _ in range(n)]
        if g % 4 == 0:
            centres.append(centres[0])
        rows += [(f"g{g}", x, y) for x, y in centres]
        if g % 5 == 0:
            rows.append((f"g{g}", None, None))
        expected[f"g{g}"] = _union_by_inclusion_exclusion(centres, r) * 1e10
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {row.g: row.union_area_m2 for row in union_area(df, ["g"], "x", "y", r).collect()}
    assert set(got) == set(expected)
    for g in expected:
        assert got[g] == pytest.approx(expected[g], rel=1e-9), g


def test_union_area_of_a_crowd(spark):
    """Hundreds of overlapping buffers against upright cuts through them (centres made up for the test)."""
    random_places = np.random.default_rng(3)
    centres = random_places.uniform(0, 6, (700, 2)) * [1, 0.5]
    side = np.cos(np.arange(17) * np.pi / 16)[::-1], np.sin(np.arange(17) * np.pi / 16)[::-1]
    width, expected = 0.002, 0.0
    for x in np.arange(-1, 7, width) + width / 2:
        near = centres[np.abs(centres[:, 0] - x) < 1]
        half = np.interp(x - near[:, 0], *side)
        low, high = near[:, 1] - half, near[:, 1] + half
        order = np.argsort(low)
        low, high = low[order], np.maximum.accumulate(high[order])
        expected += width * np.maximum(high - np.maximum(low, np.append(-np.inf, high[:-1])), 0).sum()
    df = spark.createDataFrame([("a", *map(float, c)) for c in centres], "g string, x double, y double")
    assert union_area(df, ["g"], "x", "y", 1.0).first().union_area_m2 / 1e10 == pytest.approx(expected, rel=1e-4)
