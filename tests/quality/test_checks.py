"""Tests for each data quality check on valid and invalid data, and for result reporting."""

from datetime import timedelta
from types import SimpleNamespace

import pytest

from shopwright.functions.times import utc
from shopwright.quality.checks import (
    AcceptedValues,
    Between,
    MatchesDeclaredCount,
    NotNull,
    PrimaryKey,
    Relationship,
    RowCount,
    Satisfies,
    Unique,
)
from shopwright.quality.freshness import StaleSource, require_fresh
from shopwright.quality.runner import ChecksFailed, raise_on_error, run_checks
from shopwright.quality.suite import SUITE
from tests.support.inspect import multiset, final_plan, collect_rows


@pytest.fixture
def tables(frame):
    dfs_by_name = {
        "dirty": frame("n BIGINT", (1,), (1,), (2,), (-1,), (None,), (None,)),
        "clean": frame("n BIGINT", (1,), (2,)),
        "parent": frame("key BIGINT", (1,), (1,), (2,), (None,)),
        "declared": frame(
            "n BIGINT, size BIGINT", (1, 3), (2, None), (5, 0), (None, 2)
        ),
    }
    return SimpleNamespace(read=dfs_by_name.__getitem__)


@pytest.mark.parametrize(
    ("check", "violations"),
    [
        (NotNull("n"), [(None,), (None,)]),
        (Unique("n"), [(1, 2)]),
        (PrimaryKey("n"), [(1, 2), (None, 2)]),
        (AcceptedValues("n", (1, 2)), [(-1, 1)]),
        (Between("n", minimum=1, maximum=2), [(-1,)]),
        (Satisfies("n", "n > 0"), [(-1,)]),
        (Satisfies("n", "n = 1", where="n < 2", name="scoped"), [(-1,)]),
        (Relationship("n", "parent", "key"), [(-1,)]),
        (RowCount(2), [(6,)]),
    ],
    ids=lambda value: getattr(value, "label", ""),
)
def test_checks_report_violations_and_pass_valid_rows(tables, check, violations):
    assert collect_rows(check.violations(tables.read("dirty"), tables)) == multiset(
        *violations
    )
    results = run_checks(tables, {"dirty": [check], "clean": [check]})
    assert {
        result.table_name: (result.failures, result.status) for result in results
    } == {
        "dirty": (len(violations), "warn"),
        "clean": (0, "pass"),
    }


def test_nan_is_out_of_range_but_not_null(frame):
    prices_df = frame("price DOUBLE", (float("nan"),), (-0.0,), (float("inf"),))
    assert Between("price", minimum=0).violations(prices_df).count() == 1
    assert NotNull("price").violations(prices_df).isEmpty()


def test_counts_are_reconciled_in_both_directions(tables):
    violations_df = MatchesDeclaredCount("n", "declared", "size").violations(
        tables.read("dirty"), tables
    )
    assert collect_rows(
        violations_df, "n", "size", "counted", "has_parent"
    ) == multiset(
        (1, 3, 2, True),
        (5, 0, None, True),
        (None, 2, None, True),
        (-1, None, 1, False),
        (None, None, 2, False),
    )


def test_orphan_keys_are_detected_with_a_single_join(tables):
    violations_df = MatchesDeclaredCount("n", "declared", "size").violations(
        tables.read("dirty"), tables
    )
    assert final_plan(violations_df).count("Join ") == 1


def test_only_error_severity_failures_raise(tables):
    raise_on_error(
        run_checks(
            tables, {"dirty": [NotNull("n")], "clean": [Unique("n", severity="error")]}
        )
    )
    with pytest.raises(ChecksFailed, match="dirty.n_unique: 1 failing"):
        raise_on_error(run_checks(tables, {"dirty": [Unique("n", severity="error")]}))


def test_invalid_severity_is_rejected():
    with pytest.raises(ValueError, match="severity"):
        NotNull("n", severity="fatal")


def test_suite_has_68_named_checks_including_14_with_error_severity():
    severities = {
        (table, check.label): check.severity
        for table, checks in SUITE.items()
        for check in checks
    }
    assert len(severities) == 68
    assert list(severities.values()).count("error") == 14


def test_freshness_thresholds_are_inclusive(frame):
    latest_event_time = utc("2025-03-01")
    events_df = frame("created_at TIMESTAMP", (latest_event_time,), (None,))
    statuses = [
        require_fresh(events_df, latest_event_time + timedelta(hours=age))
        for age in (-1, 12, 13, 24)
    ]
    assert statuses == ["pass", "pass", "warn", "warn"]
    with pytest.raises(StaleSource, match="no event from the last 24 hours"):
        require_fresh(events_df, latest_event_time + timedelta(hours=25))
    with pytest.raises(StaleSource, match="no event"):
        require_fresh(events_df.limit(0), latest_event_time)
