"""Test fuzzy name matching against all-pairs edit distance, and shared runs against brute-force enumeration."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations, product
from random import Random

from tests.support import (
    InputDataset,
    assert_same_rows,
    make_feed,
    registry,
    rows,
    make_trip,
)
from transitgraph.analysis.feed_quality import stale_name_suggestions
from transitgraph.operators import patterns, similar_names
from transitgraph.operators.shared_runs import closed_runs

ITEM_SCHEMA = "sequence long, weight long, place long, item long"


def edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return prev_row[-1]


def test_edit_distance_join_matches_brute_force_beyond_prefix_length(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(similar_names, "HEAD_CHARS", 5)
    random = Random(0)
    left, right = (
        {"".join(random.choices("aü😀", k=random.randint(1, 9))) for _ in range(200)}
        for _ in range(2)
    )
    pairs = similar_names.edit_distance_join(
        *[spark.createDataFrame(zip(side), "text string") for side in (left, right)], 2
    )
    assert_same_rows(
        rows(pairs),
        [pair for pair in product(left, right) if edit_distance(*pair) <= 2],
    )
    pairs.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("NestedLoop", "Cartesian"))


def test_suggestions_for_misspelled_and_extended_names(spark, tmp_path):
    # The misspellings are synthetic test data.
    notice = "bern " + "replacement bus " * 500
    feed_names = [" ZÜRICH ", "Zürich", "Bernese", notice, " ", None]
    dataset = InputDataset.of(
        spark,
        tmp_path,
        service_points=registry("Zürich", "Bern", "Bern", "Au", " "),
        stop_events=make_feed(
            *[
                make_trip(None, (None, None, None), haltestellen_name=name)
                for name in feed_names * 2
            ]
        ),
        edge_patches=[{"patch_kind": "add", "name1": "Zuerich", "name2": "Bern"}],
        elevation_overrides=[{"station_name": "X", "elevation": 1.0}],
    )
    expected = [
        ("feed", feed_names[0], 1, "Zürich", 0),
        ("patch", "Zuerich", 1, "Zürich", 2),
        ("elevation", "X", 4, "Au", 2),
    ]
    expected += [
        ("feed", notice, station, "Bern", len(notice) - 5) for station in (2, 3)
    ]
    assert_same_rows(dataset.run(stale_name_suggestions), expected)


def make_items_df(spark, sequences):
    records = [
        (n, n + 1, *entry)
        for n, items in enumerate(sequences)
        for entry in enumerate(items)
    ]
    return spark.createDataFrame(records, ITEM_SCHEMA)


def test_closed_runs_match_brute_force(spark):
    random = Random(1)
    base_sequence = random.choices(range(3), k=50)
    sequences = [
        random.choices([0, 1, 2, None], [5, 5, 2, 1], k=random.randrange(25))
        for _ in range(30)
    ]
    sequences += [
        base_sequence[random.randrange(25) : random.randrange(25, 51)]
        for _ in range(12)
    ]
    sequences += [[0] * 20, [0] * 33, [0, 1] * 15, [1, 0] * 9 + [2] + [1, 0] * 14]
    support = defaultdict(set)
    for n, items in enumerate(sequences):
        for start, stop in combinations(range(len(items) + 1), 2):
            if None not in items[start:stop]:
                support[tuple(items[start:stop])].add(n + 1)
    non_closed = {
        subrun
        for run in support
        for subrun in (run[1:], run[:-1])
        if support.get(subrun) == support[run]
    }
    closed = {
        run: weights
        for run, weights in support.items()
        if len(run) > 2 and len(weights) > 1 and run not in non_closed
    }
    result = closed_runs(make_items_df(spark, sequences), 3)
    assert_same_rows(
        rows(result),
        [(list(run), len(weights), sum(weights)) for run, weights in closed.items()],
    )


def test_closed_runs_handles_long_repeats_without_enumeration(spark):
    """The input contains over a billion contiguous subsequences."""
    loop = [1, 2, 3] * 17_000
    assert rows(
        closed_runs(make_items_df(spark, [loop, loop[1:600], [9, 3, 1, 2, 9]]), 3)
    ) == [
        (loop[1:600], 2, 3),
        ([3, 1, 2], 3, 6),
    ]
