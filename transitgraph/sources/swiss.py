"""Built-in manual corrections for the Swiss open transport feeds, as of the 2025 timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitgraph.sources.schemas import CORRECTION_TABLES, to_ddl

_CORRECTION_ROWS = {
    # Narrow-gauge platforms that belong to a main station.
    "station_aliases": [
        ("Brig Bahnhofplatz", 8501609, "Brig"),
        ("Lugano FLP", 8505300, "Lugano"),
        ("Locarno FART", 8505400, "Locarno"),
    ],
    "edge_patches": [
        # Trains between these two call at stations abroad, which the feed omits.
        ("exclude", "Basel Bad Bf", "Schaffhausen"),
        ("exclude", "Schaffhausen", "Basel Bad Bf"),
        # Self-loops at stations that a single trip calls at twice.
        ("loop", "Les Planches (Aigle)", "Les Planches (Aigle)"),
        ("loop", "Monthey-En Place", "Monthey-En Place"),
        # Express shortcut edges that cannot be detected from any single stopping train.
        ("remove", "Bern", "Zofingen"),
        ("remove", "Bern Wankdorf", "Zürich HB"),
        ("remove", "Morges", "Yverdon-les-Bains"),
        ("remove", "Aarau", "Sissach"),
        ("remove", "Bergün/Bravuogn", "Pontresina"),
        ("remove", "Interlaken West", "Spiez"),
        ("remove", "Biel/Bienne", "Grenchen Nord"),
        ("remove", "Chambrelien", "Neuchâtel"),
        ("remove", "Concise", "Yverdon-les-Bains"),
        ("remove", "Etoy", "Rolle"),
        ("remove", "Klosters Platz", "Susch"),
        # Tunnels, new lines and connectors that exist as physical track.
        ("add", "Biasca", "Erstfeld"),
        ("add", "Bern Wankdorf", "Rothrist"),
        ("add", "Chambrelien", "Corcelles-Peseux"),
        ("add", "Concise", "Grandson"),
        ("add", "Immensee", "Rotkreuz"),
        ("add", "Olten", "Rothrist"),
        ("add", "Rothrist", "Solothurn"),
        ("add", "Aarau", "Däniken SO"),
        ("add", "Liestal", "Muttenz"),
        ("add", "Thalwil", "Zürich HB"),
        ("add", "Zürich Altstetten", "Zürich HB"),
    ],
    # Elevation in metres, missing from the registry.
    "elevation_overrides": [("Tirano", 441.0)],
    # Track distance in km from Baar Lindenpark to Zug, where the kilometre markers give the wrong distance.
    "distance_overrides": [(8515993, 8502204, 1.0593)],
}


def swiss_corrections(spark: SparkSession) -> dict[str, DataFrame]:
    """Return the four correction tables to pass to ``Railway.with_tables``."""
    return {
        table: spark.createDataFrame(rows, to_ddl(CORRECTION_TABLES[table]))
        for table, rows in _CORRECTION_ROWS.items()
    }
