"""Schemas of the input tables.

``ord`` is a row's position in its source. It is unique, and only its relative order is meaningful.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

SOURCE_TABLES = {
    "stop_events": {
        "ord": "bigint",
        "file_date": "date",
        "betriebstag": "string",
        "fahrt_bezeichner": "string",
        "produkt_id": "string",
        "linien_text": "string",
        "faellt_aus_tf": "boolean",
        "bpuic": "bigint",
        "haltestellen_name": "string",
        "ankunftszeit": "string",
        "an_prognose": "string",
        "abfahrtszeit": "string",
        "ab_prognose": "string",
    },
    "service_points": {
        "number": "bigint",
        "designationofficial": "string",
        "cantonname": "string",
        "municipalityname": "string",
        "businessorganisationdescriptionen": "string",
        "wgs84east": "double",
        "wgs84north": "double",
        "height": "double",
    },
    "passenger_counts": {
        "ord": "bigint",
        "uic": "bigint",
        "jahr_annee_anno": "bigint",
        "dtv_tjm_tgm": "string",
        "dwv_tmjo_tfm": "string",
        "dnwv_tmjno_tmgnl": "string",
    },
    "line_points": {
        "ord": "bigint",
        "name_haltestelle": "string",
        "linie": "string",
        "km": "double",
        "linien_text": "string",
        "bpuic": "bigint",
    },
    "feed_lines": {"ord": "bigint", "source_file": "string", "raw_line": "string"},
}

# Registry history (SCD Type 2). Both validity dates are inclusive, and a null ``valid_to`` is open-ended.
SOURCE_TABLES["service_point_history"] = {
    **SOURCE_TABLES["service_points"],
    "valid_from": "date",
    "valid_to": "date",
}

CORRECTION_TABLES = {
    "station_aliases": {
        "alias_name": "string",
        "bpuic": "bigint",
        "station_name": "string",
    },
    "edge_patches": {"patch_kind": "string", "name1": "string", "name2": "string"},
    "elevation_overrides": {"station_name": "string", "elevation": "double"},
    "distance_overrides": {
        "bpuic1": "bigint",
        "bpuic2": "bigint",
        "distance_exact": "double",
    },
}

TABLES = {**SOURCE_TABLES, **CORRECTION_TABLES}


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnError`` if a required column is missing, ignoring the case of ``columns``."""
    available = {name.lower() for name in columns}
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnError(f"{source} lacks the column(s) {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, table: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the columns in the table's schema, keeping any ``optional`` columns that are present."""
    columns = TABLES[table]
    require_columns(df.columns, columns, table)
    extra_columns = [
        name for name in optional if name in df.columns and name not in columns
    ]
    return df.selectExpr(
        *[f"cast({name} AS {dtype}) AS {name}" for name, dtype in columns.items()],
        *extra_columns,
    )
