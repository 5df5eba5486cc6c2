"""Point-in-polygon join through a grid cover of the zones.

A spatial index re-expressed as an equi-join: each zone is expanded to the grid cells its bounding
box covers. A cell no edge comes near is either wholly inside the zone (kept, marked ``full``) or
wholly outside (dropped). A cell an edge may touch keeps the zone edges of its row of cells that
lie at or right of the cell, which are exactly the edges a ray from a point in the cell towards +x
can cross. Points are keyed by their cell and hash-joined to the cover; full cells match at once,
boundary cells by an even-odd ray count that rejects points on an edge.

The cover depends only on the zones, so its size is bounded by zone geometry and it is broadcast
when small; the points are never shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions.geometry import grid_cell, polygon_edges, strictly_inside_edges
from vigia.operators.broadcast import broadcast_if_small
from vigia.sources.tables import stored

DEFAULT_CELL = 0.002


def zone_cover(zones: DataFrame, polygon_col: str = "polygon", cell_size: float = DEFAULT_CELL) -> DataFrame:
    """The zones expanded to grid cells.

    Output: the zone columns except the polygon, plus ``_cell_x``, ``_cell_y``, ``_full`` and
    ``_edges`` (the edges to test for points in a boundary cell).
    """
    s = float(cell_size)
    eps = s * 1e-6
    keep = [c for c in zones.columns if c != polygon_col]
    z = zones.select(*keep, polygon_edges(polygon_col).alias("_all_edges"))
    xs = F.transform("_all_edges", lambda e: F.least(e["x1"], e["x2"]))
    xe = F.transform("_all_edges", lambda e: F.greatest(e["x1"], e["x2"]))
    ys = F.transform("_all_edges", lambda e: F.least(e["y1"], e["y2"]))
    ye = F.transform("_all_edges", lambda e: F.greatest(e["y1"], e["y2"]))
    z = z.select(
        "*",
        F.explode(F.sequence(grid_cell(F.array_min(xs), s), grid_cell(F.array_max(xe), s))).alias("_cell_x"),
    ).select(
        "*",
        F.explode(F.sequence(grid_cell(F.array_min(ys), s), grid_cell(F.array_max(ye), s))).alias("_cell_y"),
    )
    x0 = F.col("_cell_x") * s
    y0 = F.col("_cell_y") * s
    x1 = x0 + s
    y1 = y0 + s
    row_edges = F.filter(
        "_all_edges",
        lambda e: (F.greatest(e["y1"], e["y2"]) >= y0 - eps)
        & (F.least(e["y1"], e["y2"]) <= y1 + eps)
        & (F.greatest(e["x1"], e["x2"]) >= x0 - eps),
    )
    z = z.withColumn("_row_edges", row_edges)
    touching = F.exists("_row_edges", lambda e: F.least(e["x1"], e["x2"]) <= x1 + eps)
    centre_inside = strictly_inside_edges(F.col("_all_edges"), x0 + s / 2, y0 + s / 2)
    z = z.withColumn("_touching", touching)
    z = z.where(F.col("_touching") | centre_inside)
    # The cover is small and bounded by zone geometry, and every point join of a run probes it.
    return stored(z.select(
        *keep,
        "_cell_x",
        "_cell_y",
        (~F.col("_touching")).alias("_full"),
        F.when(F.col("_touching"), F.col("_row_edges")).otherwise(F.array().cast(z.schema["_row_edges"].dataType)).alias("_edges"),
    ))


def polygon_join(
    points: DataFrame,
    zones: DataFrame,
    x: str,
    y: str,
    polygon_col: str = "polygon",
    how: str = "inner",
    cell_size: float = DEFAULT_CELL,
    cover: DataFrame | None = None,
) -> DataFrame:
    """Pair each point with every zone whose polygon holds it strictly inside.

    ``how='left'`` keeps points inside no zone once, with NULL zone columns. Zone columns must
    not clash with point columns. Points with NULL coordinates match nothing.
    """
    cov = cover if cover is not None else zone_cover(zones, polygon_col, cell_size)
    cov = broadcast_if_small(cov)
    px, py = F.col(x), F.col(y)
    pts = points.withColumn("_pcx", grid_cell(px, cell_size)).withColumn("_pcy", grid_cell(py, cell_size))
    cond: Column = (
        (pts["_pcx"] == cov["_cell_x"])
        & (pts["_pcy"] == cov["_cell_y"])
        & (cov["_full"] | strictly_inside_edges(cov["_edges"], px, py))
    )
    return pts.join(cov, cond, how).drop("_pcx", "_pcy", "_cell_x", "_cell_y", "_full", "_edges")
