"""Operators for the stop registry, passenger counts and node lists.

Where a function takes ``by``, those columns group both stations and edges into separate graphs, such as one per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitgraph.functions.parsing import parse_grouped_integer

# Mappings from node column name to source column name.
REGISTRY_COLUMNS = {
    "bpuic": "number",
    "station_name": "designationofficial",
    "canton": "cantonname",
    "municipality": "municipalityname",
    "company": "businessorganisationdescriptionen",
    "longitude": "wgs84east",
    "latitude": "wgs84north",
    "elevation": "height",
}
TRAFFIC_COLUMNS = {
    "avg_daily_traffic": "dtv_tjm_tgm",
    "avg_daily_traffic_weekdays": "dwv_tmjo_tfm",
    "avg_daily_traffic_weekends": "dnwv_tmjno_tmgnl",
}


def registry(service_points: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the service point columns under their node column names, plus any ``extra_cols``."""
    return service_points.selectExpr(
        *[f"{source} AS {name}" for name, source in REGISTRY_COLUMNS.items()],
        *extra_cols,
    )


def latest_traffic(counts: DataFrame) -> DataFrame:
    """Return the row with the latest ``count_year`` for each station, with both raw and parsed passenger counts.

    Ties are broken by source order, keeping the first row. Unparseable counts are null, never filled from another row.
    """
    latest_row = F.max_by(
        F.struct(
            F.col("jahr_annee_anno").alias("count_year"),
            "ord",
            *TRAFFIC_COLUMNS.values(),
        ),
        F.struct("jahr_annee_anno", F.bitwise_not("ord")),
    )
    latest_counts = (
        counts.dropna(subset=["uic", "jahr_annee_anno"])
        .groupBy("uic")
        .agg(latest_row.alias("chosen"))
    )
    parsed_cols = {
        name: parse_grouped_integer(F.col(source))
        for name, source in TRAFFIC_COLUMNS.items()
    }
    return latest_counts.selectExpr("uic AS bpuic", "chosen.*").withColumns(parsed_cols)


def invalid_traffic_figures(traffic: DataFrame) -> DataFrame:
    """Return one row per non-null raw count in ``latest_traffic`` that cannot be parsed as a number."""
    raw_counts = traffic.unpivot(
        ["bpuic", "count_year", "ord"], list(TRAFFIC_COLUMNS.values()), "figure", "text"
    )
    return raw_counts.filter(
        F.col("text").isNotNull() & parse_grouped_integer(F.col("text")).isNull()
    )


def attach_traffic(stations: DataFrame, traffic: DataFrame) -> DataFrame:
    """Add the passenger counts, which are null for stations without traffic data."""
    return stations.join(traffic.select("bpuic", *TRAFFIC_COLUMNS), "bpuic", "left")


def uniquely_named(stations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``station_name`` and ``bpuic`` of stations with a unique name."""
    names = stations.groupBy(*by, "station_name").agg(
        F.expr("if(count(*) = 1, min(bpuic), NULL) AS bpuic")
    )
    return names.filter("bpuic IS NOT NULL")


def edge_endpoints(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct station ids that appear as an edge endpoint."""
    return edges.selectExpr(*by, "explode(array(bpuic1, bpuic2)) AS bpuic").distinct()


def filter_endpoint_stations(
    stations: DataFrame, edges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the stations that are an endpoint of at least one edge."""
    return stations.join(edge_endpoints(edges, by), [*by, "bpuic"], "left_semi")


def attach_endpoint_columns(
    edges: DataFrame, stations: DataFrame, *columns: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add station columns for both endpoints as ``<column>1`` and ``<column>2``, with nulls for unknown stations."""
    result = edges
    for suffix in "12":
        lookup = stations.selectExpr(
            *by, *[f"{name} AS {name}{suffix}" for name in ("bpuic", *columns)]
        )
        result = result.join(lookup, [*by, f"bpuic{suffix}"], "left")
    return result.select(
        *edges.columns, *[name + suffix for suffix in "12" for name in columns]
    )


def attach_names(
    edges: DataFrame, stations: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the registry names ``name1`` and ``name2``, which are used to match patches to edges."""
    return attach_endpoint_columns(
        edges, stations.withColumnRenamed("station_name", "name"), "name", by=by
    )
