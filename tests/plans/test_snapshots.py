"""Tests for SCD Type 2 history across multiple runs."""

import pytest

from shopwright.functions.times import utc
from shopwright.plans.snapshots import snapshot_centers, snapshot_products
from tests.support.inspect import CrashingWarehouse, multiset, data_files, collect_rows

T1 = utc("2024-01-01")
T2 = utc("2024-01-02")
T3 = utc("2024-01-03")


@pytest.fixture
def centers(source):
    return lambda names_by_id: source(
        "center_extracts",
        [{"id": id, "name": name} for id, name in names_by_id.items()],
    )


def read_center_history(warehouse):
    return collect_rows(
        warehouse.read("center_history"), "id", "name", "valid_from", "valid_to"
    )


def test_changes_create_new_versions_without_rewriting_closed_versions(
    warehouse, centers
):
    snapshot_centers(warehouse, centers({1: "A", 2: "A", 3: None, 4: "A"}), T1)
    snapshot_centers(
        warehouse, centers({1: "A", 2: "B", 3: "A", 5: "A", None: "A"}), T2
    )
    closed_version_files = {
        path
        for path in data_files(warehouse, "center_history")
        if "DEFAULT" not in path.parent.name
    }
    snapshot_centers(warehouse, centers({1: "A", 2: "A", 3: "A", 5: "A"}), T3)
    assert read_center_history(warehouse) == multiset(
        (1, "A", T1, None),
        *((2, "A", T1, T2), (2, "B", T2, T3), (2, "A", T3, None)),
        *((3, None, T1, T2), (3, "A", T2, None)),
        (4, "A", T1, None),
        (5, "A", T2, None),
    )
    assert closed_version_files and closed_version_files <= data_files(
        warehouse, "center_history"
    )


def test_snapshot_recovers_from_crash_and_reruns_are_idempotent(
    spark, warehouse, centers
):
    snapshot_centers(warehouse, centers({1: "A", 2: "A"}), T1)
    with pytest.raises(InterruptedError):
        snapshot_centers(
            CrashingWarehouse(spark, warehouse.folder.root), centers({2: "B"}), T2
        )
    for extract, run_time in (({2: "B"}, T2), ({2: "B"}, T2), ({1: "A", 2: "A"}, T1)):
        snapshot_centers(warehouse, centers(extract), run_time)
    assert read_center_history(warehouse) == multiset(
        (1, "A", T1, None), (2, "A", T1, T2), (2, "B", T2, None)
    )


def test_product_changes_are_detected_only_by_updated_at(warehouse, source):
    def make_extract(*products):
        return source(
            "product_extracts",
            [
                {"id": id, "cost": cost, "updated_at": updated_at}
                for id, cost, updated_at in products
            ],
        )

    snapshot_products(
        warehouse, make_extract((1, 5.0, T2), (2, 5.0, T2), (3, 5.0, T2)), T2
    )
    snapshot_products(
        warehouse,
        make_extract((1, 5.0, T3), (2, 9.0, T2), (3, 9.0, T1), (4, 9.0, None)),
        T3,
    )
    assert collect_rows(
        warehouse.read("product_history"), "id", "cost", "valid_from", "valid_to"
    ) == multiset(
        (1, 5.0, T2, T3), (1, 5.0, T3, None), (2, 5.0, T2, None), (3, 5.0, T2, None)
    )
