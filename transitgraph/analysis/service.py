"""Train service metrics by station, line, station pair and canton, and day-over-day changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitgraph.functions.times import day_type
from transitgraph.operators.distances import with_straight_km
from transitgraph.operators.edges import PAIR
from transitgraph.operators.histograms import median, percentile, with_cumulative_counts
from transitgraph.operators.ordered import Ordering, with_lead
from transitgraph.operators.rides import (
    counted_rides,
    repartition_by_pair,
    pareto_optimal_rides,
    usable_rides,
)
from transitgraph.operators.stations import attach_endpoint_columns, attach_traffic
from transitgraph.operators.trips import legs
from transitgraph.plans.backfill import daily_totals
from transitgraph.railway import Railway, Source
from transitgraph.sources.scratch import materialize

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14


def station_service_and_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each station's daily train calls with its passenger count, for weekdays and weekends."""
    railway = Railway.open(spark, source)
    daily_calls = railway.calls.groupBy("bpuic", "service_day").count()
    daily_calls = materialize(
        daily_calls.withColumn("day_type", day_type(F.col("service_day")))
    )
    day_counts = daily_calls.groupBy("day_type").agg(
        F.count_distinct("service_day").alias("days")
    )
    service = daily_calls.groupBy("bpuic", "day_type").agg(
        F.sum("count").alias("calls")
    )
    # There are only two day types, so the day counts are safe to broadcast.
    service = service.join(F.broadcast(day_counts), "day_type").join(
        attach_traffic(railway.served, railway.traffic), "bpuic"
    )
    return service.selectExpr(
        "bpuic",
        "day_type",
        "calls",
        "calls / days AS calls_per_day",
        "if(day_type = 'weekend', avg_daily_traffic_weekends, avg_daily_traffic_weekdays) AS passengers",
    ).withColumn("passengers_per_call", F.expr("passengers / calls_per_day"))


def train_km_by_line(spark: SparkSession, source: Source) -> DataFrame:
    """Compute total straight-line train kilometres and average speed per line label and service day."""
    railway = Railway.open(spark, source)
    leg_stats = legs(railway.trips, leaving=["line_text"]).groupBy(
        "service_day", "line_text", *PAIR
    )
    leg_stats = materialize(
        leg_stats.agg(
            F.count("*").alias("legs"),
            F.expr("count_if(minutes > 0) AS moving_legs"),
            F.expr("sum(if(minutes > 0, minutes, NULL)) AS minutes"),
        )
    )
    distances = materialize(
        with_straight_km(leg_stats.select(*PAIR).distinct(), railway.registry)
    )
    by_line = leg_stats.join(distances, PAIR, "left").groupBy(
        "service_day", "line_text"
    )
    total_km = F.expr("sum(km * nullif(moving_legs, 0))")
    return by_line.agg(
        F.sum("legs").alias("legs"),
        F.expr("sum(if(km IS NULL, 0, moving_legs)) AS measured_legs"),
        total_km.alias("km"),
        (60 * total_km / F.expr("sum(if(km IS NULL, NULL, minutes))")).alias(
            "speed_kmh"
        ),
    )


def edge_headways(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily headways on each next-stop edge, and the mean wait of a passenger arriving at random."""
    group_keys = ["service_day", *PAIR]
    valid_legs = legs(Railway.open(spark, source).trips).filter(
        "bpuic1 != bpuic2 AND departure_minute IS NOT NULL"
    )
    # Deduplicating leaves at most one departure per edge and minute, which bounds the window partition size.
    departures = valid_legs.select(*group_keys, "departure_minute").distinct()
    prev_departure = F.lag("departure_minute").over(
        Window.partitionBy(*group_keys).orderBy("departure_minute")
    )
    headways = departures.withColumn(
        "gap", F.col("departure_minute") - prev_departure
    ).filter("gap IS NOT NULL")
    return headways.groupBy(*group_keys).agg(
        (F.count("*") + 1).alias("departures"),
        F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"),
        F.avg("gap").alias("mean_gap"),
        F.expr("sum(double(gap) * gap) / (2 * sum(gap)) AS mean_wait"),
    )


def direct_ride_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize direct rides per station pair and day: first and last departure, minimum and median duration."""
    group_keys = ["service_day", *PAIR]
    trips = Railway.open(spark, source).trips
    by_duration = repartition_by_pair(usable_rides(trips), trips).groupBy(
        *group_keys, "duration"
    )
    histogram = by_duration.agg(
        F.sum("rides").alias("rides"),
        F.min("start").alias("low"),
        F.max("start").alias("high"),
    )
    by_pair = with_cumulative_counts(
        histogram, group_keys, "duration", "rides"
    ).groupBy(*group_keys)
    return by_pair.agg(
        F.sum("rides").alias("rides"),
        F.min("low").alias("first_start"),
        F.max("high").alias("last_start"),
        F.min("duration").alias("fastest"),
        median("duration").alias("median_duration"),
    )


def undominated_rides(spark: SparkSession, source: Source) -> DataFrame:
    """Filter the temporal graph to Pareto-optimal rides, dropping those that another train overtakes."""
    return pareto_optimal_rides(usable_rides(Railway.open(spark, source).trips))


def ride_duration_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the 50th, 90th and 99th percentiles of direct ride duration per origin station.

    The values are exact, because a histogram over condensed runs is cheaper than a quantile sketch over all rides.
    """
    rides = usable_rides(Railway.open(spark, source).runs).withColumnRenamed(
        "bpuic1", "bpuic"
    )
    histogram = rides.groupBy("bpuic", "duration").agg(F.sum("rides").alias("rides"))
    quantiles = [
        percentile("duration", percent).alias(f"p{percent}") for percent in (50, 90, 99)
    ]
    by_station = with_cumulative_counts(
        histogram, ["bpuic"], "duration", "rides"
    ).groupBy("bpuic")
    return by_station.agg(F.sum("rides").alias("rides"), *quantiles)


def canton_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate direct rides into an origin-destination matrix by canton; unknown cantons are null."""
    railway = Railway.open(spark, source)
    rides = counted_rides(railway.runs).filter("bpuic1 != bpuic2")
    pair_stats = rides.groupBy(*PAIR).agg(
        F.sum("rides").alias("rides"),
        F.expr("min(if(duration > 0, duration, NULL)) AS fastest"),
        F.expr("sum(if(duration > 0, rides, NULL)) AS timed_rides"),
        F.expr("sum(if(duration > 0, double(rides) * duration, NULL)) AS minutes"),
    )
    flows = attach_endpoint_columns(pair_stats, railway.registry, "canton").groupBy(
        "canton1", "canton2"
    )
    return flows.agg(
        F.sum("rides").alias("rides"),
        F.count("*").alias("station_pairs"),
        F.min("fastest").alias("fastest"),
        F.expr("sum(minutes) / sum(timed_rides) AS mean_duration"),
    )


def connection_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the daily and cumulative number of distinct direct connections starting in each canton.

    Builds one HyperLogLog sketch per canton and day, then merges them in date order for the cumulative count.
    """
    railway = Railway.open(spark, source)
    cantons = railway.registry.select("bpuic", "canton")
    runs_with_canton = railway.daily_runs.transform(
        lambda calls: calls.join(cantons, "bpuic", "left")
    )
    rides = counted_rides(runs_with_canton, boarding=["canton"]).filter(
        "bpuic1 != bpuic2"
    )
    daily_sketches = rides.groupBy(F.col("canton1").alias("canton"), "service_day").agg(
        F.sum("rides").alias("rides"),
        F.hll_sketch_agg(F.xxhash64(*PAIR), _HLL_PRECISION).alias("sketch"),
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("canton").orderBy("service_day")
    )
    return daily_sketches.select(
        "canton",
        "service_day",
        "rides",
        F.hll_sketch_estimate("sketch").alias("day_pairs"),
        F.hll_sketch_estimate(cumulative_sketch).alias("pairs_so_far"),
    )


def network_day_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Find next-stop edges that were added, removed or changed in frequency since the previous service day."""
    railway = Railway.open(spark, source)
    edges = daily_totals(railway, "stops", railway.daily_runs)
    edges = materialize(edges.select("service_day", *PAIR, "num_connections"))
    days = materialize(edges.select("service_day").distinct())
    calendar = with_lead(
        days, Ordering((), ("service_day",)), {"next_day": "service_day"}
    )
    stacked_counts = edges.join(materialize(calendar), "service_day").selectExpr(
        *PAIR,
        "stack(2, service_day, 0L, num_connections, next_day, num_connections, 0L) AS (day, before, now)",
    )
    after_first_day = stacked_counts.filter(
        F.col("day") > days.agg(F.min("service_day")).scalar()
    )
    changes = after_first_day.groupBy(F.col("day").alias("service_day"), *PAIR).agg(
        F.sum("before").alias("connections_before"),
        F.sum("now").alias("connections_now"),
    )
    prev = F.col("connections_before")
    curr = F.col("connections_now")
    change_kind = (
        F.when(prev == 0, "new")
        .when(curr == 0, "gone")
        .when(curr > prev, "more")
        .otherwise("fewer")
    )
    return changes.filter(prev != curr).withColumn("change_kind", change_kind)
