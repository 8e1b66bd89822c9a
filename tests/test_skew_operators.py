"""Test the skew-handling operators on input where one hot key accounts for a third of the rows."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    InputDataset,
    assert_same_rows,
    make_feed,
    rows,
    session_setting,
    make_trip,
)
from transitgraph.operators.edges import leg_totals
from transitgraph.operators.lookups import join_lookup
from transitgraph.operators.rides import ride_totals
from transitgraph.operators.validity import History, with_period


@pytest.fixture(scope="module")
def records():
    random = Random(0)
    return [
        (
            n % 3 and random.randrange(1, 60),
            random.choice([None, 1.5, 2.5, -4.0]),
            n,
            random.choice([None, n]),
        )
        for n in range(240)
    ]


@pytest.fixture
def frame(spark, records):
    return spark.createDataFrame(
        records, "key long, mark double, place long, value long"
    )


def sort_and_group(records, grouped):
    def group_key(record):
        return record[0] if grouped else 0

    ordered = sorted(
        records,
        key=lambda record: (
            group_key(record),
            record[1] is None,
            record[1] or 0,
            record[2],
        ),
    )
    return [list(group) for _, group in groupby(ordered, group_key)]


@pytest.mark.parametrize("dated", [False, True])
def test_streaming_join_with_large_lookup_spreads_hot_key_across_partitions(
    spark, tmp_path, dated
):
    events = spark.range(9000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id", "DATE'2026-01-01' AS day"
    )
    events.write.parquet(str(tmp_path / "landing"))
    stream = spark.readStream.schema(events.schema).parquet(str(tmp_path / "landing"))
    lookup = spark.range(8000).selectExpr("id AS key", "-id AS name")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
            if dated:
                enriched = History.of(with_period(lookup), "key").attach(
                    stream, "day", "id"
                )
            else:
                enriched = join_lookup(stream, lookup, ["key"], "id")
            writer = enriched.withColumn(
                "task", F.spark_partition_id()
            ).writeStream.trigger(availableNow=True)
            writer.start(
                str(tmp_path / "out"), checkpointLocation=str(tmp_path / "progress")
            ).awaitTermination()
    joined = rows(spark.read.parquet(str(tmp_path / "out")))
    assert_same_rows(
        [row[:-1] for row in joined], rows(events.join(lookup, "key", "left"))
    )
    assert max(Counter(row[-1] for row in joined).values()) < len(joined) / 4


def test_small_lookup_join_does_not_shuffle(spark, frame, capsys):
    join_lookup(
        frame, spark.range(60).selectExpr("id AS key", "-id AS name"), ["key"], "place"
    ).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_aggregates_trip_with_billions_of_rides_without_enumeration(spark, tmp_path):
    copies = 60_000
    events = make_feed(
        make_trip("T", (1, "07:59", "08:00"), (2, "08:05", "08:06")) * copies
    )
    dataset = InputDataset.of(spark, tmp_path, stop_events=events)
    num_pairs = copies * (copies - 1) // 2
    assert rows(ride_totals(dataset.railway.runs)) == [
        (1, 1, num_pairs, num_pairs, -num_pairs),
        (1, 2, num_pairs + copies, num_pairs + copies, 5 * (num_pairs + copies)),
        (2, 1, num_pairs, num_pairs, -7 * num_pairs),
        (2, 2, num_pairs, num_pairs, -num_pairs),
    ]
    repeats = copies - 1
    expected_legs = [
        (1, 1, repeats, repeats, -repeats),
        (1, 2, 1, 1, 5),
        (2, 2, repeats, repeats, -repeats),
    ]
    assert rows(leg_totals(dataset.railway.runs)) == expected_legs
