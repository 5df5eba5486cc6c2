"""Declared schemas of the raw inputs, in file order.

These are the layouts the loads rely on; ``validate_raw_schemas`` compares stored tables with
them before any build runs.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COMMUNE_SHAPES = _schema(
    ("multipolygon", S), ("id", D), ("object", S), ("commune", D),
    ("neighborhoods", S), ("perimeter", D), ("area", D),
)

NEIGHBORHOOD_SHAPES = _schema(
    ("multipolygon", S), ("neighborhood", S), ("commune", D),
    ("perimeter", D), ("area", D), ("object", S),
)

SUBWAY_STOPS = _schema(("long", D), ("lat", D), ("id", D), ("estacion", S), ("linea", S))

POLICE_POSTS = _schema(
    ("long", D), ("lat", D), ("id", D), ("nombre", S), ("calle", S), ("altura", S),
    ("calle2", S), ("direccion", S), ("telefonos", S), ("observaciones", S),
    ("observaciones_2", S), ("barrio", S), ("comuna", S), ("codigo_postal", S),
    ("codigo_postal_argentino", S),
)

CRIME_REPORTS_A = _schema(
    ("id", L), ("fecha", T.DateType()), ("franja_horaria", S), ("tipo_delito", S),
    ("subtipo_delito", S), ("cantidad_registrada", S), ("comuna", S), ("barrio", S),
    ("lat", D), ("long", D),
)

CRIME_REPORTS_B = _schema(
    ("id_mapa", S), ("anio", D), ("mes", S), ("dia", S), ("fecha", T.DateType()),
    ("franja_horaria", S), ("tipo_delito", S), ("subtipo_delito", S), ("uso_armas", S),
    ("barrio", S), ("comuna", S), ("lat", S), ("long", S), ("victimas", D),
)

SCHOOL_PATHS = _schema(
    ("cue", L), ("name", S), ("address", S), ("path_id", S), ("scope", S), ("barrio", S),
    ("comuna", S), ("de", S), ("x", D), ("y", D), ("lat", D), ("long", D),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "commune_shapes": COMMUNE_SHAPES,
    "neighborhood_shapes": NEIGHBORHOOD_SHAPES,
    "subway_stops": SUBWAY_STOPS,
    "police_posts": POLICE_POSTS,
    "crime_reports_a": CRIME_REPORTS_A,
    "crime_reports_b": CRIME_REPORTS_B,
    "school_paths": SCHOOL_PATHS,
}
