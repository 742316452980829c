"""DuckDB SQL equivalents of the quality reports over the raw tables. Tests compare the Spark output against them."""

from shopwright.models.equivalent_sql import (
    BACKFILLED_MODELS,
    LIVE_MODELS,
    STAGED_EVENTS,
)
from shopwright.sources.equivalent_sql import CENTER_SEED_RECORDS
from shopwright.sources.shop import ARRIVAL_COLUMNS, SCHEMAS

_STATUSES = "('Processing', 'Cancelled', 'Shipped', 'Complete', 'Returned')"
_UNKNOWN_ORDER = "t.order_id IS NOT NULL AND NOT EXISTS (FROM stg_orders o WHERE o.order_id = t.order_id)"
_UNKNOWN_PRODUCT = "t.product_id IS NOT NULL AND NOT EXISTS (FROM stg_products p WHERE p.product_id = t.product_id)"
_ITEM_COLUMNS = ("order_id", "user_id", "product_id", "item_sale_price")
_MISSING_STAGE_PREDICATES = {
    "returned_at": "returned_at IS NULL AND status = 'Returned'",
    "delivered_at": "delivered_at IS NULL AND (returned_at IS NOT NULL OR status = 'Complete')",
    "shipped_at": "shipped_at IS NULL AND (delivered_at IS NOT NULL OR status = 'Shipped')",
}
_MART_MEASURES = (
    "total_sale_price",
    "total_product_cost",
    "total_profit",
    "total_discount",
    "total_sold_menswear",
    "total_sold_womenswear",
    "days_since_first_order",
)

_RECONCILIATION = """
SELECT coalesce(o.order_id, g.order_id) AS order_id, user_id, status, num_items_ordered, n AS num_of_items_in_order,
    CASE WHEN is_order IS NULL THEN 'no_order' WHEN n IS NULL THEN 'no_items'
        WHEN n <> num_items_ordered THEN 'count_mismatch' END AS problem
FROM (SELECT *, true AS is_order FROM stg_orders) o
FULL JOIN (SELECT order_id, count(*) AS n FROM stg_order_items GROUP BY 1) g ON o.order_id = g.order_id
WHERE problem IS NOT NULL"""


def _not_null_queries(*columns: str) -> dict[str, str]:
    return {
        f"{column}_not_null": f"FROM t WHERE {column} IS NULL" for column in columns
    }


def _non_negative_queries(*columns: str) -> dict[str, str]:
    return {
        f"{column}_min_0": f"FROM t WHERE {column} < 0 OR isnan({column})"
        for column in columns
    }


def _key_queries(column: str) -> dict[str, str]:
    return {
        **_not_null_queries(column),
        f"{column}_unique": f"SELECT {column} FROM t GROUP BY 1 HAVING count({column}) > 1",
    }


def _report_sql(
    table: str, error_queries: dict[str, str], warning_queries: dict[str, str]
) -> str:
    """Build SQL that returns one row per check. Each check's query selects its violations from `table`, aliased `t`."""
    counts_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS check_name, '{severity}' AS severity, count(*) AS failures FROM ({violations_sql})"
        for severity, checks in (("error", error_queries), ("warn", warning_queries))
        for name, violations_sql in checks.items()
    )
    return f"(WITH t AS (FROM {table}) SELECT *, if(failures = 0, 'pass', severity) AS status FROM ({counts_sql}))"


_ORDER_KEY_QUERIES = {
    "order_id_primary_key": "SELECT order_id FROM t GROUP BY 1 HAVING count(order_id) <> 1"
}
_ITEM_ROW_QUERIES = {
    **_not_null_queries(*_ITEM_COLUMNS),
    **_non_negative_queries("item_sale_price"),
    "order_id_relationship": f"FROM t WHERE {_UNKNOWN_ORDER}",
    "product_id_relationship": f"FROM t WHERE {_UNKNOWN_PRODUCT}",
}
_CHECKS = {
    "stg_orders": (
        {**_ORDER_KEY_QUERIES, **_not_null_queries("user_id", "created_at")},
        {
            **_not_null_queries("status", "num_items_ordered"),
            **_non_negative_queries("num_items_ordered"),
            **{
                f"{stage}_not_null": f"FROM t WHERE {predicate}"
                for stage, predicate in _MISSING_STAGE_PREDICATES.items()
            },
            "unexpected_order_status": f"SELECT DISTINCT status FROM t WHERE status NOT IN {_STATUSES}",
            "shipped_at_order": "FROM t WHERE shipped_at < created_at",
            "delivered_at_order": "FROM t WHERE delivered_at < shipped_at",
            "returned_at_order": "FROM t WHERE returned_at < delivered_at",
        },
    ),
    "stg_order_items": (
        _key_queries("order_item_id"),
        {**_ITEM_ROW_QUERIES, "order_details_match_order": _RECONCILIATION},
    ),
    "stg_products": (
        {
            **_key_queries("product_id"),
            "department_accepted_values": "SELECT DISTINCT department FROM t WHERE department NOT IN ('Men', 'Women')",
        },
        {
            **_not_null_queries("cost", "retail_price", "department"),
            **_non_negative_queries("cost", "retail_price"),
            "retail_price_covers_cost": "FROM t WHERE retail_price < cost",
        },
    ),
    "order_items_products": (
        _key_queries("order_item_id"),
        {
            **_not_null_queries(
                *_ITEM_COLUMNS,
                "product_department",
                "product_cost",
                "product_retail_price",
            ),
            **_not_null_queries("item_profit", "item_discount"),
            "item_profit_identity": "FROM t WHERE item_profit <> item_sale_price - product_cost",
            "item_discount_identity": "FROM t WHERE item_discount <> product_retail_price - item_sale_price",
        },
    ),
    "dim_orders": (
        {
            **_ORDER_KEY_QUERIES,
            "order_id_relationship": f"FROM t WHERE {_UNKNOWN_ORDER}",
        },
        {
            **_not_null_queries("order_was_created_on_weekend", *_MART_MEASURES),
            **{
                f"{measure}_min_0": f"FROM t WHERE {measure} < -0.000001"
                for measure in _MART_MEASURES
            },
        },
    ),
    "first_order_created": ({}, _not_null_queries("user_id")),
    "stg_events": (_key_queries("event_id"), {}),
    "center_seed": (
        {},
        {**_key_queries("id"), "row_count": "SELECT 1 FROM t HAVING count(*) <> 2"},
    ),
}
_REPORTS = {table: _report_sql(table, *checks) for table, checks in _CHECKS.items()}

SUITE_REPORT = f"""{LIVE_MODELS},
first_order_created AS (SELECT DISTINCT user_id FROM stg_orders),
stg_events AS ({STAGED_EVENTS}),
center_seed AS ({CENTER_SEED_RECORDS})
""" + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, * FROM {report}"
    for table, report in _REPORTS.items()
)

ORDERS_REPORT = f"{BACKFILLED_MODELS} FROM {_REPORTS['stg_orders']}"
ITEMS_REPORT = f"{BACKFILLED_MODELS} FROM {_REPORTS['stg_order_items']}"
PRODUCTS_REPORT = f"{BACKFILLED_MODELS} FROM {_REPORTS['stg_products']}"
MARGINS_REPORT = f"{BACKFILLED_MODELS} FROM {_REPORTS['order_items_products']}"
MART_REPORT = f"{BACKFILLED_MODELS} FROM {_REPORTS['dim_orders']}"

ITEMS_WITH_NULLS = BACKFILLED_MODELS + " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, * FROM stg_order_items WHERE {column} IS NULL"
    for column in ("order_item_id", *_ITEM_COLUMNS)
)

DUPLICATE_EVENT_IDS = "SELECT id AS event_id, count(*) AS occurrences FROM web_events GROUP BY 1 HAVING count(id) > 1"

ORDER_KEY_VIOLATIONS = f"""{BACKFILLED_MODELS}
SELECT order_id AS primary_key, count(*) AS occurrences FROM stg_orders GROUP BY 1 HAVING count(order_id) <> 1"""

UNKNOWN_VALUES = f"""{BACKFILLED_MODELS}
SELECT 'status' AS column_name, status AS bad_value, count(*) AS occurrences
FROM stg_orders WHERE status NOT IN {_STATUSES} GROUP BY 2
UNION ALL
SELECT 'department', department, count(*) FROM stg_products WHERE department NOT IN ('Men', 'Women') GROUP BY 2"""

ORPHANED_ITEMS = f"""{BACKFILLED_MODELS}
SELECT 'order_id' AS column_name, * FROM stg_order_items t WHERE {_UNKNOWN_ORDER}
UNION ALL SELECT 'product_id', * FROM stg_order_items t WHERE {_UNKNOWN_PRODUCT}"""

RULE_VIOLATIONS = """
FROM (
    SELECT 'shipped_at_order' AS rule_name, order_id AS row_id,
        (epoch_us(created_at) - epoch_us(shipped_at)) / 1e6 AS shortfall FROM shop_orders
    UNION ALL
    SELECT 'delivered_at_order', order_id, (epoch_us(shipped_at) - epoch_us(delivered_at)) / 1e6 FROM shop_orders
    UNION ALL
    SELECT 'returned_at_order', order_id, (epoch_us(delivered_at) - epoch_us(returned_at)) / 1e6 FROM shop_orders)
WHERE shortfall > 0
UNION ALL SELECT 'retail_price_covers_cost', id, cost - retail_price FROM products WHERE retail_price < cost"""

VALUES_OUT_OF_RANGE = """
FROM (
    SELECT 'item_sale_price' AS column_name, id AS row_id, sale_price AS bad_value FROM order_items
    UNION ALL SELECT 'cost', id, cost FROM products
    UNION ALL SELECT 'retail_price', id, retail_price FROM products
    UNION ALL SELECT 'num_items_ordered', order_id, num_of_item FROM shop_orders)
WHERE bad_value < 0 OR isnan(bad_value)"""

MISSING_STAGE_TIMES = LIVE_MODELS + " UNION ALL ".join(
    f"SELECT '{stage}' AS column_name, * FROM stg_orders WHERE {predicate}"
    for stage, predicate in _MISSING_STAGE_PREDICATES.items()
)

ORDER_RECONCILIATION = LIVE_MODELS + _RECONCILIATION

ROW_COUNT_MISMATCHES = f"""{BACKFILLED_MODELS}
FROM (VALUES
    ('order_items_products', (SELECT count(*) FROM order_items_products), (SELECT count(*) FROM stg_order_items)),
    ('dim_orders', (SELECT count(*) FROM dim_orders), (SELECT count(*) FROM stg_orders))
) counts(table_name, row_count, expected_rows)
WHERE row_count <> expected_rows"""

_FAILING_ITEMS = ", t AS (FROM stg_order_items) " + " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, order_item_id {violations_sql}"
    for name, violations_sql in _ITEM_ROW_QUERIES.items()
)
ITEM_FAILURES_BY_RUN = f"""
SELECT check_name, order_item_id, count(*) FILTER (run = 1) AS first_run_rows,
    count(*) FILTER (run = 2) AS second_run_rows,
    CASE WHEN first_run_rows = 0 THEN 'new' WHEN second_run_rows = 0 THEN 'resolved' ELSE 'ongoing' END AS state
FROM (
    SELECT *, 1 AS run FROM ({LIVE_MODELS} {_FAILING_ITEMS})
    UNION ALL SELECT *, 2 FROM ({BACKFILLED_MODELS} {_FAILING_ITEMS}))
GROUP BY 1, 2"""

CLASSIFIED_ORDERS = f"""{BACKFILLED_MODELS}
SELECT *,
    CASE WHEN order_id IS NULL THEN 'null_order_id'
        WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'conflicting_order_id'
        WHEN user_id IS NULL THEN 'null_user_id' WHEN created_at IS NULL THEN 'null_created_at' END AS reason,
    if(reason IS NULL, 'published', 'quarantine') AS destination
FROM (SELECT *, count(*) AS copies FROM stg_orders GROUP BY ALL)"""

FRESHNESS_RESULTS = """
SELECT *, (epoch_us(checked_at) - epoch_us(max_created_at)) / 3.6e9 AS age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > 24 THEN 'error' WHEN age_hours > 12 THEN 'warn' ELSE 'pass' END
        AS status
FROM (
    SELECT checked_at, (SELECT max(created_at) FROM web_events WHERE loaded_at < checked_at) AS max_created_at
    FROM hours)"""

HOURLY_FRESHNESS = f"""
WITH hours(checked_at) AS (
    FROM generate_series(TIMESTAMPTZ '2025-03-01 00:00:00+00', TIMESTAMPTZ '2025-04-01 00:00:00+00', INTERVAL 1 HOUR))
{FRESHNESS_RESULTS}"""

SOURCE_INVENTORY = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, min(arrival) AS first_arrival, max(arrival) AS last_arrival
    FROM (SELECT {ARRIVAL_COLUMNS.get(table, "NULL::TIMESTAMPTZ")} AS arrival FROM {table})"""
    for table in SCHEMAS
)

COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})) AS top_count,
        {f"max(length({column}))" if dtype == "STRING" else "NULL::BIGINT"} AS max_length
    FROM {table}"""
    for table in ("web_events", "shop_orders", "order_items", "products")
    for column, dtype in map(str.split, SCHEMAS[table].split(", "))
)

HISTORY_VIOLATIONS = """
WITH judged AS (
    SELECT id, valid_from, valid_to,
        id IS NULL OR valid_from IS NULL OR coalesce(valid_to <= valid_from, false) AS invalid
    FROM center_history_archive),
v AS (FROM judged WHERE NOT invalid),
points AS (SELECT id, valid_from AS t FROM v UNION SELECT id, valid_to FROM v WHERE valid_to IS NOT NULL),
spans AS (
    SELECT id, t, lead(t) OVER (PARTITION BY id ORDER BY t) AS until,
        (SELECT count(*) FROM v WHERE v.id = p.id AND valid_from <= t AND (valid_to IS NULL OR valid_to > t)) AS n
    FROM points p),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY t)
        - row_number() OVER (PARTITION BY id, least(n, 2) ORDER BY t) AS run
    FROM spans)
SELECT id, 'invalid' AS problem, valid_from AS from_at, valid_to AS to_at, 1::BIGINT AS versions
FROM judged WHERE invalid
UNION ALL
SELECT id, if(n = 0, 'gap', 'overlap') AS problem, min(t), last(until ORDER BY t), max(n)
FROM runs WHERE n > 1 OR (n = 0 AND until IS NOT NULL) GROUP BY id, problem, run
UNION ALL
SELECT id, if(n = 0, 'no_open_version', 'several_open_versions'), NULL, NULL, n
FROM (SELECT id, count(*) - count(valid_to) AS n FROM v GROUP BY 1) WHERE n <> 1"""

STALE_PERIODS = " UNION ALL ".join(
    f"""(
    WITH hours AS (
        SELECT unnest(generate_series(date_trunc('hour', min(loaded_at)) + INTERVAL 1 HOUR,
            TIMESTAMPTZ '2025-04-01 00:00:00+00', INTERVAL 1 HOUR)) AS t
        FROM {table}),
    aged AS (
        SELECT t, (epoch_us(t) - (SELECT epoch_us(max({column})) FROM {table} WHERE loaded_at < t)) / 3.6e9 AS age
        FROM hours),
    stale AS (SELECT *, t - to_hours(row_number() OVER (ORDER BY t)) AS run FROM aged WHERE coalesce(age > 12, true))
    SELECT '{table}' AS source_name, '{column}' AS time_column, min(t) AS first_stale_at, max(t) AS last_stale_at,
        count(*) FILTER (coalesce(age > 24, true)) AS error_hours, max(age) AS max_age_hours,
        if(error_hours > 0, 'error', 'warn') AS status
    FROM stale GROUP BY run)"""
    for table in ("web_events", "shop_orders", "order_items")
    for column in ("created_at", "loaded_at")
    if column in SCHEMAS[table]
)

_ORDER_RELATIONSHIP_QUERIES = {
    "order_id_relationship": f"FROM t WHERE {_UNKNOWN_ORDER}"
}
CHECKS_ON_RESTAGED_ORDERS = f"""{LIVE_MODELS}
SELECT 'stg_orders' AS table_name, * FROM {_REPORTS["stg_orders"]}
UNION ALL SELECT 'stg_order_items', *
FROM {_report_sql("stg_order_items", {}, {**_ORDER_RELATIONSHIP_QUERIES, "order_details_match_order": _RECONCILIATION})}
UNION ALL SELECT 'dim_orders', *
FROM {_report_sql("(FROM shop_orders UNION ALL FROM order_backfill)", _ORDER_RELATIONSHIP_QUERIES, {})}"""


def _failures_sql(table: str, key: str, *upstream_tables: str) -> str:
    """Build SQL that counts a table's failures by key. It returns no rows if a blocking check fails upstream."""
    columns_by_check = {
        "unexpected_order_status": "NULL, status",
        "department_accepted_values": "NULL, department",
        "order_details_match_order": "order_id, NULL",
    }
    union_sql = " UNION ALL ".join(
        f"SELECT '{name}', {columns_by_check.get(name, f'{key}, NULL::TEXT')}, '{severity}' FROM ({violations_sql})"
        for severity, checks in zip(("error", "warn"), _CHECKS[table], strict=True)
        for name, violations_sql in checks.items()
    )
    upstream_filter = "".join(
        f" AND NOT EXISTS (FROM {_REPORTS[name]} WHERE status = 'error')"
        for name in upstream_tables
    )
    return f"""(
    WITH t AS (FROM {table})
    SELECT '{table}' AS table_name, *, count(*) AS failures FROM ({union_sql}) f(check_name, row_key, bad_value, severity)
    WHERE ('{key}' <> 'order_item_id' OR NOT EXISTS (FROM order_items WHERE id IS NULL)) {upstream_filter} GROUP BY ALL)"""


BUILD_FAILURES = f"""{LIVE_MODELS}
FROM {_failures_sql("stg_orders", "order_id")}
UNION ALL FROM {_failures_sql("stg_order_items", "order_item_id")}
UNION ALL FROM {_failures_sql("stg_products", "product_id")}
UNION ALL FROM {_failures_sql("order_items_products", "order_item_id", "stg_order_items", "stg_products")}
UNION ALL FROM {_failures_sql("dim_orders", "order_id", "stg_orders", "stg_order_items", "stg_products")}"""
