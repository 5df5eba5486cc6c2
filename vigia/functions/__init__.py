"""Column expressions: planar geometry, text checks and calendar attributes."""

from vigia.functions import calendar, geometry, text

__all__ = ["calendar", "geometry", "text"]
