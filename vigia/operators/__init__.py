"""Table operators Spark lacks, composed from native joins, windows and expressions."""

from vigia.operators.broadcast import broadcast_if_small
from vigia.operators.buffer_join import buffer_join, site_cells
from vigia.operators.keys import key_violations, orphans, with_sequential_id
from vigia.operators.pareto import pareto_cut
from vigia.operators.polygon_join import polygon_join, zone_cover
from vigia.operators.union_area import union_area

__all__ = [
    "broadcast_if_small",
    "buffer_join",
    "key_violations",
    "orphans",
    "pareto_cut",
    "polygon_join",
    "site_cells",
    "union_area",
    "with_sequential_id",
    "zone_cover",
]
