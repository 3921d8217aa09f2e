"""Tests for window operations over skewed partition keys."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate

import pytest

from crosstown.operators.ordering import (
    split_into_blocks,
    medians,
    with_preceding_max,
    with_sequence,
)
from tests.helpers import assert_rows


def make_skewed_rows():
    """Generate rows with a hot key, a hot null key of mostly duplicate rows, and a long tail of rare keys."""
    rng = random.Random(1)
    keys = (
        ["hot"] * 1000 + [None] * 100 + [f"k{rng.randrange(200)}" for _ in range(1000)]
    )
    return [(key, rng.randrange(300), rng.choice([None, 1, 2])) for key in keys] + [
        (None, 7, 1)
    ] * 900


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in sorted(rows, key=lambda row: (row[1], row[2] or 0)):
        groups[key].append(values)
    return groups


@pytest.fixture(params=["small", "large"])
def skewed(spark, request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
    return spark.createDataFrame(make_skewed_rows(), "key string, time int, value int")


def test_row_number_and_lead(skewed):
    expected = [
        (key, *row, seq, next_row[1])
        for key, group in group_by_key(make_skewed_rows()).items()
        for seq, (row, next_row) in enumerate(zip(group, group[1:] + [(None, None)]), 1)
    ]
    assert_rows(
        with_sequence(skewed, ["key"], ["time", "value"], following=["value"]), expected
    )


def test_running_total(skewed):
    expected = [
        (key, *row, total)
        for key, group in group_by_key(make_skewed_rows()).items()
        for row, total in zip(group, accumulate(time for time, _ in group))
    ]
    assert_rows(
        with_sequence(skewed, ["key"], ["time", "value"], weight="time"), expected
    )


def test_preceding_max(skewed):
    expected = [
        (key, *row, preceding_max or None)
        for key, group in group_by_key(make_skewed_rows()).items()
        for row, preceding_max in zip(
            group, accumulate((value or 0 for _, value in group), max, initial=0)
        )
    ]
    assert_rows(
        with_preceding_max(skewed, ["key"], ["time", "value"], "value"), expected
    )


def test_medians(skewed):
    times_by_key = {
        key: [time for time, _ in group]
        for key, group in group_by_key(make_skewed_rows()).items()
    }
    expected = [
        (key, len(times), statistics.fmean(times), float(statistics.median(times)))
        for key, times in times_by_key.items()
    ]
    assert_rows(medians(skewed, ["key"], "time"), expected)


def test_block_size_is_bounded_when_all_rows_are_identical(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("crosstown.operators.ordering.MAX_BLOCK_BYTES", 20_000)
    blocks_df, _ = split_into_blocks(
        spark.range(8000).selectExpr("'hot' AS key", "7 AS time"), ["key"], ["time"]
    )
    block_sizes = [row["count"] for row in blocks_df.groupBy("block").count().collect()]
    assert sum(block_sizes) == 8000
    assert max(block_sizes) <= 1000
