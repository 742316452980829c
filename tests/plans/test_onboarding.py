"""Tests for staging sources that have no declared schema."""

import pyarrow as pa
import pyarrow.parquet as pq

from shopwright.models.queries import auto_stage
from shopwright.plans.build_queries import source_onboarding
from shopwright.plans.onboarding import onboard
from tests.support.inspect import multiset, collect_rows
from tests.support.shop import write_shop


def test_undeclared_source_is_staged_with_schema_evolution(spark, warehouse, tmp_path):
    source_path = tmp_path / "users.parquet"
    source_path.mkdir()
    pq.write_table(
        pa.table({"id": [1, 1, None], "valid": ["", None, "x"]}),
        source_path / "0.parquet",
    )
    assert collect_rows(onboard(warehouse, "users", str(source_path))) == multiset(
        ("users", 1, "id", "user_id", "bigint", 3, 1, 2),
        ("users", 2, "valid", "valid", "string", 3, 1, None),
    )
    pq.write_table(
        pa.table({"id": [2], "valid": ["y"], "age": [30]}), source_path / "1.parquet"
    )
    onboard(warehouse, "users", str(source_path))
    staged_df = auto_stage(spark, str(tmp_path), "users")
    assert staged_df.columns == ["user_id", "valid", "age"]
    assert (
        collect_rows(staged_df)
        == collect_rows(warehouse.read("base_users"))
        >= multiset((2, "y", 30), (1, "", None))
    )


def test_empty_source_is_profiled_and_source_without_id_keeps_column_names(
    spark, tmp_path
):
    pq.write_table(pa.table({"key": [1]}), tmp_path / "customer.parquet")
    profile_df = source_onboarding(spark, write_shop(tmp_path))
    assert collect_rows(
        profile_df.where("position = 1"), "staged_column", "row_count", "key_failures"
    ) == multiset(
        ("key", 1, None), ("distribution_center_id", 0, 0), ("product_extract_id", 0, 0)
    )
