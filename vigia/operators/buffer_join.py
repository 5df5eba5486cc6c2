"""Point-in-buffer join of points with the 32-gon buffers of sites.

Cells have side 2r, so each site's buffer box covers at most four cells. Sites are expanded to
those cells and hash-joined with points keyed by their own cell; the closed-form 32-gon test then
decides. Overlapping buffers each get the point. The site side is broadcast when its checked size
allows; otherwise both sides shuffle on the cell key, and AQE splits cells made hot by clustered
points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions.geometry import grid_cell, inside_buffer
from vigia.operators.broadcast import broadcast_if_small


def site_cells(sites: DataFrame, sx: str, sy: str, radius: float, cell_size: float | None = None) -> DataFrame:
    """Sites with coordinates, one row per grid cell their buffer's box overlaps (``_cell_x/_cell_y``)."""
    s = float(cell_size or 2 * radius)
    r = float(radius)
    x, y = F.col(sx), F.col(sy)
    located = sites.where(x.isNotNull() & y.isNotNull())
    return located.select(
        "*", F.explode(F.sequence(grid_cell(x - r, s), grid_cell(x + r, s))).alias("_cell_x")
    ).select(
        "*", F.explode(F.sequence(grid_cell(y - r, s), grid_cell(y + r, s))).alias("_cell_y")
    )


def buffer_join(
    points: DataFrame,
    sites: DataFrame,
    px: str,
    py: str,
    sx: str,
    sy: str,
    radius: float,
    how: str = "inner",
) -> DataFrame:
    """Pair each point with every site whose buffer of ``radius`` holds it strictly inside.

    Site columns must not clash with point columns.
    """
    s = 2 * float(radius)
    cells = broadcast_if_small(site_cells(sites, sx, sy, radius, s))
    pts = points.withColumn("_pcx", grid_cell(F.col(px), s)).withColumn("_pcy", grid_cell(F.col(py), s))
    cond = (
        (pts["_pcx"] == cells["_cell_x"])
        & (pts["_pcy"] == cells["_cell_y"])
        & inside_buffer(F.col(px) - F.col(sx), F.col(py) - F.col(sy), radius)
    )
    return pts.join(cells, cond, how).drop("_pcx", "_pcy", "_cell_x", "_cell_y")


def merged_buffer_join(points: DataFrame, sites: DataFrame, unit: str, px: str, py: str, sx: str, sy: str, radius: float) -> DataFrame:
    """``points`` with ``unit``, once for each unit that has the point inside any buffer of its sites.

    The centres of a unit that reach a cell travel together, so a point meets each unit once and
    nothing has to be made distinct afterwards.
    """
    s = 2 * float(radius)
    centres = site_cells(sites.select(unit, F.col(sx).alias("_x"), F.col(sy).alias("_y")), "_x", "_y", radius, s)
    units = centres.groupBy(unit, "_cell_x", "_cell_y").agg(F.collect_set(F.struct("_x", "_y")).alias("_centres"))
    keyed = points.withColumns({"_cell_x": grid_cell(F.col(px), s), "_cell_y": grid_cell(F.col(py), s)})
    inside = F.exists("_centres", lambda c: inside_buffer(F.col(px) - c["_x"], F.col(py) - c["_y"], radius))
    return keyed.join(broadcast_if_small(units), ["_cell_x", "_cell_y"]).where(inside).drop("_cell_x", "_cell_y", "_centres")
