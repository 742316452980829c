"""Test temporal joins against nested-loop reference implementations, and test interval merging."""

from collections import Counter
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from shopwright.functions.times import EPOCH
from shopwright.operators.temporal import (
    as_of_join,
    forward_interval_join,
    merge_intervals,
    version_at,
)
from shopwright.session import create_local_dataframe
from tests.support.inspect import multiset, collect_rows

MINUTE = timedelta(minutes=1)
TOLERANCE = 3 * MINUTE

keys = st.sampled_from([1, 1, 1, 2, None])
times = st.sampled_from([EPOCH + minutes * MINUTE for minutes in range(-6, 7)] + [None])
keyed_times = st.lists(
    st.tuples(keys, times, st.sampled_from([0, 1, None])), min_size=12, max_size=30
)
few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def _create_join_inputs(spark, left, right):
    return (
        create_local_dataframe(spark, left, "key BIGINT, at TIMESTAMP, own BIGINT"),
        create_local_dataframe(
            spark, right, "key BIGINT, other_at TIMESTAMP, other BIGINT"
        ),
    )


def _find_matches_in_range(row, right_rows, min_offset, max_offset):
    key, ts, _ = row
    return [
        other[1:]
        for other in right_rows
        if None not in (key, ts, other[1])
        and other[0] == key
        and min_offset <= other[1] - ts <= max_offset
    ]


@few_examples
@given(keyed_times, keyed_times)
def test_as_of_joins_select_latest_match_and_break_ties_by_greatest_value(
    crowded, left, right
):
    def find_latest_match(row, tolerance):
        candidates = _find_matches_in_range(row, right, -tolerance, timedelta(0))
        return max(
            candidates,
            key=lambda match: (match[0], match[1] is not None, match[1]),
            default=(None, None),
        )

    join_args = (*_create_join_inputs(crowded, left, right), "key", "at", "other_at")
    assert collect_rows(as_of_join(*join_args, TOLERANCE)) == Counter(
        row + find_latest_match(row, TOLERANCE) for row in left
    )
    assert collect_rows(version_at(*join_args)) == Counter(
        row + find_latest_match(row, timedelta(days=1)) for row in left
    )


@few_examples
@given(keyed_times, keyed_times)
def test_forward_interval_join_returns_each_match_once(crowded, left, right):
    joined = forward_interval_join(
        *_create_join_inputs(crowded, left, right), "key", "at", "other_at", TOLERANCE
    )
    assert collect_rows(joined) == Counter(
        row + match
        for row in left
        for match in _find_matches_in_range(row, right, timedelta(0), TOLERANCE)
        or [(None, None)]
    )


def test_merge_intervals_handles_inclusive_gap_and_nested_intervals(frame):
    def make_interval(key, start, end, events=1):
        return key, EPOCH + start * MINUTE, EPOCH + end * MINUTE, events

    intervals = frame(
        "key BIGINT, first TIMESTAMP, last TIMESTAMP, events BIGINT",
        *(make_interval(1, 0, 0), make_interval(1, 3, 3), make_interval(1, 6.001, 7)),
        *(
            make_interval(2, 0, 20),
            make_interval(2, 5, 5),
            make_interval(2, 22, 22),
            make_interval(2, 22, 22),
        ),
    )
    assert collect_rows(
        merge_intervals(intervals, "key", "first", "last", TOLERANCE, ["events"])
    ) == multiset(
        make_interval(1, 0, 3, events=2),
        make_interval(1, 6.001, 7),
        make_interval(2, 0, 22, events=4),
    )
