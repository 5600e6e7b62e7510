"""Compare per-key time series operators with brute-force results, across time bucket boundaries."""

from datetime import date, timedelta
from itertools import groupby, zip_longest
from random import Random

import pytest
from pyspark.sql import functions as F

from pendopo.operators.calendar import build_calendar, build_calendar_for_dates
from pendopo.operators.history import build_versions, with_final_observation
from pendopo.operators.skew import HOT_KEY_MIN_ROWS
from pendopo.operators.slicing import split_by_time
from pendopo.operators.timeline import merge_spans, with_next_row, with_lookahead_sum
from tests.support import assert_same_rows, parse_datetime, make_df, group_by_key

START = parse_datetime("2026-02-20")
OBSERVATION_SCHEMA = "key string, time timestamp_ntz, value int"

parametrize_skew_threshold = pytest.mark.parametrize(
    "crowded_from", [25, HOT_KEY_MIN_ROWS], ids=["split", "whole"]
)


def null_least(value):
    return (value is not None, value)


@pytest.fixture(scope="module")
def observations():
    """Generate rows for frequently changing, constant, all-duplicate, null and low-volume keys."""
    rng = Random(11)

    def make_observations(key, count, values):
        offsets = [timedelta(milliseconds=rng.randrange(count)) for _ in range(count)]
        return [(key, START + offset, rng.choice(values)) for offset in offsets]

    rows = make_observations("restless", 400, [1, 1, 1, 2, None]) + make_observations(
        "steady", 200, [7]
    )
    rows += [("copied", START, 3)] * 300 + make_observations(None, 60, [None, None, 1])
    return rows + [
        row for key in "abcdef" for row in make_observations(key, 6, [1, 2, None])
    ]


def build_timelines(observations) -> dict:
    """Return each key's maximum value per timestamp, sorted by time."""
    values_by_key_time = group_by_key(
        ((key, time), value) for key, time, value in observations
    )
    points_by_key = group_by_key(
        (key, (t, max(values, key=null_least)))
        for (key, t), values in values_by_key_time.items()
    )
    return {key: sorted(points) for key, points in points_by_key.items()}


@parametrize_skew_threshold
def test_build_versions_collapses_consecutive_equal_values(
    spark, observations, crowded_from
):
    expected = []
    for key, timeline in build_timelines(observations).items():
        starts = [next(run) for _, run in groupby(timeline, key=lambda point: point[1])]
        ends = [time for time, _ in starts[1:]]
        for version, ((time, value), end) in enumerate(
            zip_longest(starts, ends), start=1
        ):
            expected.append((key, version, value, time, end))

    df = make_df(spark, OBSERVATION_SCHEMA, observations)
    result_df = build_versions(
        df, ["key"], "time", ["value"], crowded_from=crowded_from
    )
    assert_same_rows(result_df, expected)


@parametrize_skew_threshold
def test_earlier_observations_are_paired_with_the_final_observation(
    spark, observations, crowded_from
):
    expected = [
        (key, *point, timeline[-1])
        for key, timeline in build_timelines(observations).items()
        for point in timeline[:-1]
    ]
    df = make_df(spark, OBSERVATION_SCHEMA, observations)
    assert_same_rows(
        with_final_observation(df, ["key"], "time", ["value"], crowded_from), expected
    )


@pytest.fixture(scope="module")
def events():
    """Generate events at distinct whole hours over five weeks for each of two keys."""
    rng = Random(13)
    return [
        (key, START + timedelta(hours=hour), rng.randrange(9))
        for key in "ab"
        for hour in sorted(rng.sample(range(840), 300))
    ]


def test_next_row_is_found_across_time_buckets(spark, events):
    max_gap = timedelta(hours=3)

    def find_next_event(key, time):
        candidates = [
            (t, v) for k, t, v in events if k == key and time < t <= time + max_gap
        ]
        return min(candidates, default=None)

    result_df = with_next_row(
        make_df(spark, OBSERVATION_SCHEMA, events), ["key"], "time", max_gap, ["value"]
    )
    assert_same_rows(
        result_df, [(*event, find_next_event(*event[:2])) for event in events]
    )


@pytest.mark.parametrize("length", [timedelta(hours=5), timedelta(days=9)], ids=str)
def test_lookahead_sum_excludes_window_end(spark, events, length):
    def sum_window(key, time):
        return sum(v for k, t, v in events if k == key and time <= t < time + length)

    df = make_df(spark, OBSERVATION_SCHEMA, events)
    result_df = with_lookahead_sum(df, ["key"], "time", "value", length, "ahead")
    assert_same_rows(result_df, [(*event, sum_window(*event[:2])) for event in events])


@pytest.mark.parametrize("gap", [timedelta(0), timedelta(hours=2)], ids=str)
def test_spans_merge_when_overlapping_or_within_gap(spark, events, gap):
    spans = [
        (key, time, time + timedelta(hours=hours), 1) for key, time, hours in events
    ]
    expected = []
    for key, start, end, _ in spans:
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            _, start, previous_end, count = expected.pop()
            expected.append((key, start, max(previous_end, end), count + 1))
        else:
            expected.append((key, start, end, 1))

    df = make_df(
        spark, "key string, start timestamp_ntz, end timestamp_ntz, spans int", spans
    )
    assert_same_rows(
        merge_spans(df, ["key"], "start", "end", gap, {"spans": F.sum}), expected
    )


def test_slices_contain_every_row_once_and_stay_balanced_despite_an_outlier(
    spark, events
):
    rows = [*events, ("a", None, 0), ("a", parse_datetime("2052-01-01"), 0)]
    slices = [
        part.collect()
        for part in split_by_time(make_df(spark, OBSERVATION_SCHEMA, rows), "time", 3)
    ]

    assert_same_rows([row for part in slices for row in part], rows)
    assert all(abs(len(part) - len(rows) / 3) < 15 for part in slices)
    first, second, third = ([row.time for row in part if row.time] for part in slices)
    assert max(first) < min(second) and max(second) < min(third)


def calendar_row(day: date) -> tuple:
    date_parts = (
        day.year,
        (day.month + 2) // 3,
        day.month,
        day.day,
        day.isoweekday() % 7 + 1,
    )
    names = f"{day:%B %b %A %a}".split()
    return (day, *date_parts, *names, "Weekend" if day.isoweekday() > 5 else "Weekday")


def test_calendar_has_every_day_of_six_years_in_order(spark):
    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(2191)]
    assert days[-1] == date(2030, 12, 31)
    assert build_calendar(spark).collect() == list(map(calendar_row, days))


def test_calendar_for_dates_covers_only_their_years(spark):
    dates = [(date(2024, 2, 29),), (date(2024, 3, 1),), (date(2052, 12, 31),), (None,)]
    days = [
        date(year, 1, 1) + timedelta(days=n)
        for year in (2024, 2052)
        for n in range(366)
    ]
    result_df = build_calendar_for_dates(make_df(spark, "day date", dates), "day")
    assert_same_rows(result_df, map(calendar_row, days))
