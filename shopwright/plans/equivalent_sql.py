"""Reference DuckDB SQL over the raw tables for build and load results. Tests compare the Spark output against it."""

from shopwright.models.equivalent_sql import (
    BACKFILLED_MODELS,
    EVENT_COLUMNS,
    IS_LATEST_DELIVERY,
    LIVE_MODELS,
)
from shopwright.sources.equivalent_sql import CENTER_SEED_RECORDS, CSV_RECORDS

_EVENT_COMPARISON_COLUMNS = (
    "event_id, user_id, session_id, created_at, ip_address, city, web_link, event_type"
)
_EVENT_LOAD_DATES = ("2025-03-23", "2025-03-26", "2025-03-29", "2025-04-01")


def _midnight_sql(day: str) -> str:
    return f"TIMESTAMPTZ '{day} 00:00:00+00'"


def _mart_build_sql(orders: str = "shop_orders", products: str = "products") -> str:
    """Return SQL for the status and written row count of the mart's five tables, with a fixed department list."""
    return f"""(
    WITH o AS (
        SELECT count(*) AS n, n = least(count(DISTINCT order_id), count(user_id), count(created_at)) AS ok
        FROM {orders}),
    i AS (SELECT count(*) AS n, n = count(DISTINCT id) AS ok, n = count(id) AS written FROM order_items),
    p AS (
        SELECT count(*) AS n, n = count(DISTINCT id) AND count(*) FILTER (department NOT IN ('Men', 'Women')) = 0 AS ok
        FROM {products})
    SELECT outcome.* FROM o, i, p, (VALUES
        ('stg_orders', if(o.ok, 'ok', 'error'), o.n),
        ('stg_order_items', if(i.ok, 'ok', 'error'), if(i.written, i.n, NULL)),
        ('stg_products', if(p.ok, 'ok', 'error'), p.n),
        ('order_items_products', if(i.ok AND p.ok, 'ok', 'skipped'), if(i.ok AND p.ok, i.n, NULL)),
        ('dim_orders', if(o.ok AND i.ok AND p.ok, 'ok', 'skipped'), if(o.ok AND i.ok AND p.ok, o.n, NULL))
    ) outcome(table_name, status, row_count))"""


def _event_source_sql(day: str) -> str:
    return f"""(
    SELECT {EVENT_COLUMNS}, loaded_at FROM web_events WHERE loaded_at < {_midnight_sql(day)}
    QUALIFY id IS NULL OR {IS_LATEST_DELIVERY})"""


def _event_loads_sql(first_day: str, *later_days: str) -> str:
    """Return a WITH clause whose `loaded` CTE is the event table after a load at midnight on each given day."""
    ctes = [f"run_0 AS {_event_source_sql(first_day)}"]
    for run, day in enumerate(later_days):
        ctes.append(f"""
        newest_{run} AS (SELECT max(created_at) AS newest FROM run_{run}),
        taken_{run} AS (
            SELECT * EXCLUDE (newest) FROM {_event_source_sql(day)}, newest_{run}
            WHERE newest IS NULL OR created_at > newest - INTERVAL 72 HOUR),
        run_{run + 1} AS (
            SELECT s.* FROM run_{run} s, newest_{run}
            WHERE newest IS NOT NULL AND NOT EXISTS (
                FROM taken_{run} t
                WHERE t.event_id = s.event_id AND s.created_at >= {_midnight_sql(day)} - INTERVAL 168 HOUR)
            UNION ALL FROM taken_{run})""")
    return f"WITH {', '.join(ctes)}, loaded AS (SELECT * EXCLUDE (loaded_at) FROM run_{len(later_days)})"


_BOTH_DEPARTMENTS_SOLD = """(
    SELECT count(DISTINCT department) = 2 FROM products
    WHERE department IN ('Men', 'Women') AND id IN (SELECT product_id FROM order_items))"""


def _production_run_sql(fresh_since: str) -> str:
    """Return SQL for each table's status and written row count after a run against an empty warehouse."""
    return f"""
WITH mart AS {_mart_build_sql()},
seed AS (
    SELECT count(*) AS n, count(*) FILTER (NOT accepted) = 0
        AND EXISTS (FROM center_csv_files WHERE file_name = 'centers_new.csv') AS ok
    FROM ({CSV_RECORDS}) WHERE file_name = 'centers_new.csv'),
built AS (
    SELECT table_name, if(unsold, 'error', status) AS status, if(unsold, NULL, row_count) AS row_count
    FROM (SELECT *, table_name = 'dim_orders' AND status = 'ok' AND NOT {_BOTH_DEPARTMENTS_SOLD} AS unsold FROM mart)
    UNION ALL SELECT 'stg_products_v1', status, row_count FROM mart WHERE table_name = 'stg_products'
    UNION ALL SELECT 'center_seed', if(ok, 'ok', 'error'), if(ok, n, NULL) FROM seed
    UNION ALL
    SELECT 'stg_events', if(count(*) = count(id), 'ok', 'error'), count(DISTINCT id) + count(*) - count(id)
    FROM web_events
    UNION ALL
    SELECT 'center_history', 'ok', count(DISTINCT id) FROM center_extracts
    WHERE extracted_at = (SELECT max(extracted_at) FROM center_extracts))
SELECT table_name, if(fresh, status, 'skipped') AS status, if(fresh, row_count, NULL) AS row_count
FROM built, (SELECT max(created_at) >= {_midnight_sql(fresh_since)} AS fresh FROM web_events)"""


def _production_run_as_of_sql(day: str, fresh_since: str) -> str:
    """Return `_production_run_sql` as of midnight on `day`, adding key counts and sales totals for written tables."""
    source_ctes = "".join(
        f"{table} AS (FROM main.{table} WHERE loaded_at < {_midnight_sql(day)}), "
        for table in ("web_events", "shop_orders", "order_items")
    )
    return f"""(
    WITH {source_ctes} center_extracts AS (FROM main.center_extracts WHERE extracted_at <= {_midnight_sql(day)})
    SELECT *,
        CASE WHEN row_count IS NULL THEN NULL
            WHEN table_name LIKE '%orders' THEN (SELECT count(DISTINCT order_id) FROM shop_orders)
            WHEN table_name LIKE '%items%' THEN (SELECT count(DISTINCT id) FROM order_items)
            WHEN table_name LIKE '%products%' THEN (SELECT count(DISTINCT id) FROM products)
            WHEN table_name = 'stg_events' THEN (SELECT count(DISTINCT id) FROM web_events)
            WHEN table_name = 'center_seed' THEN (SELECT count(DISTINCT id) FROM ({CENTER_SEED_RECORDS}))
            ELSE row_count END AS key_count,
        CASE WHEN table_name = 'dim_orders' AND row_count IS NOT NULL
            THEN (SELECT sum(sale_price) FROM order_items SEMI JOIN shop_orders USING (order_id)) END AS sales_total
    FROM ({_production_run_sql(fresh_since)}))"""


def _centers_as_of_sql(day: str) -> str:
    return f"""(
    SELECT id, name, latitude, longitude FROM center_extracts
    WHERE id IS NOT NULL
        AND extracted_at = (SELECT max(extracted_at) FROM center_extracts WHERE extracted_at <= {_midnight_sql(day)})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY name DESC, latitude DESC, longitude DESC) = 1)"""


PRODUCTION_OUTCOMES = _production_run_sql("2025-03-31")

TWO_PRODUCTION_RUNS = f"""
WITH one AS {_production_run_as_of_sql("2025-03-29", "2025-03-28")}, two AS {_production_run_as_of_sql("2025-04-01", "2025-03-31")},
continued AS (
    SELECT 'stg_events' AS table_name, if(count(*) = count(DISTINCT event_id), 'ok', 'error') AS status,
        count(*) AS row_count, count(DISTINCT event_id) AS key_count
    FROM ({_event_loads_sql("2025-03-29", "2025-04-01")} FROM loaded)
    UNION ALL
    SELECT 'center_history', 'ok', count(*), count(DISTINCT id)
    FROM ({_centers_as_of_sql("2025-03-29")} UNION {_centers_as_of_sql("2025-04-01")}))
SELECT 1::BIGINT AS run, * FROM one
UNION ALL
SELECT 2, one.table_name, coalesce(c.status, two.status), coalesce(c.row_count, two.row_count, one.row_count),
    coalesce(c.key_count, two.key_count, one.key_count), if(two.row_count IS NULL, one.sales_total, two.sales_total)
FROM one JOIN two USING (table_name)
LEFT JOIN continued c ON c.table_name = one.table_name AND 'skipped' NOT IN (one.status, two.status)"""

CHECKED_MART = f"""{LIVE_MODELS}
FROM dim_orders WHERE {_BOTH_DEPARTMENTS_SOLD} AND (SELECT bool_and(status = 'ok') FROM {_mart_build_sql()})"""

UNCHECKED_MART = f"{BACKFILLED_MODELS} FROM dim_orders"

BLOCKED_BUILD_OUTCOMES = f"""
WITH one AS {_mart_build_sql()}, two AS {_mart_build_sql(products="(FROM products UNION ALL FROM product_backfill)")}
SELECT 1::BIGINT AS build, * FROM one
UNION ALL
SELECT 2, table_name, two.status, coalesce(two.row_count, one.row_count) FROM one JOIN two USING (table_name)"""

RETRY_OUTCOMES = f"""
WITH one AS {_mart_build_sql(orders="(FROM shop_orders UNION ALL FROM order_backfill)")}, two AS {_mart_build_sql()}
SELECT table_name, one.status AS first_status, two.status AS final_status,
    CASE WHEN one.status <> 'ok' AND two.row_count IS NOT NULL THEN 2 WHEN one.row_count IS NOT NULL THEN 1
        END::BIGINT AS written_by,
    if(written_by = 2, two.row_count, one.row_count) AS row_count
FROM one JOIN two USING (table_name)"""

RESTATED_ORDERS = f"""{LIVE_MODELS},
old_totals AS (
    SELECT order_id, sum(cost) AS old_cost, sum(sale_price - cost) AS old_profit
    FROM order_items i JOIN product_extracts p ON p.id = i.product_id
    WHERE extracted_at = (SELECT max(extracted_at) FROM product_extracts) GROUP BY 1)
SELECT order_id, old_cost, total_product_cost AS new_cost, old_profit, total_profit AS new_profit
FROM order_totals SEMI JOIN stg_orders USING (order_id) LEFT JOIN old_totals USING (order_id)
WHERE abs(old_cost - new_cost) > 0.00001 OR (old_cost IS NULL) <> (new_cost IS NULL)
    OR abs(old_profit - new_profit) > 0.00001 OR (old_profit IS NULL) <> (new_profit IS NULL)"""

MART_CONTRACT_RESULTS = f"""{BACKFILLED_MODELS},
promised(contract_position, column_name, expected_type) AS (VALUES
    (1::BIGINT, 'order_id', 'bigint'), (2, 'order_created_at', 'timestamp'),
    (3, 'order_was_created_on_weekend', 'boolean'), (4, 'order_shipped_at', 'timestamp'),
    (5, 'order_delivered_at', 'timestamp'), (6, 'order_returned_at', 'timestamp'), (7, 'order_status', 'string'),
    (8, 'num_items_ordered', 'bigint'), (9, 'total_sale_price', 'double'), (10, 'total_product_cost', 'double'),
    (11, 'total_profit', 'double'), (12, 'total_discount', 'double'), (13, 'total_sold_menswear', 'double'),
    (14, 'total_sold_womenswear', 'double'), (15, 'days_since_first_order', 'bigint')),
actual AS (
    SELECT column_name, expected_type AS actual_type, 1 AS n FROM promised WHERE column_name NOT LIKE 'total_sold%'
    UNION ALL
    SELECT 'total_sold_' || lower(product_department) || 'swear', 'double', count(DISTINCT product_department)
    FROM order_items_products WHERE product_department IS NOT NULL GROUP BY 1)
SELECT column_name, contract_position, expected_type, actual_type,
    CASE WHEN n IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'unexpected' WHEN n > 1 THEN 'repeated'
        ELSE 'ok' END AS verdict
FROM promised FULL JOIN actual USING (column_name)"""

PUBLISHED_ORDERS = f"{LIVE_MODELS} FROM stg_orders"

PUBLISHED_ITEMS = f"""
WITH live AS ({LIVE_MODELS} FROM stg_order_items), whole AS ({BACKFILLED_MODELS} FROM stg_order_items)
FROM whole WHERE NOT EXISTS (FROM whole WHERE order_item_id IS NULL)
UNION ALL
FROM live
WHERE EXISTS (FROM whole WHERE order_item_id IS NULL) AND NOT EXISTS (FROM live WHERE order_item_id IS NULL)"""

PRODUCT_VERSION_READS = """
SELECT read_as, id AS product_id, cost, retail_price, department, if(read_as = 'v1', NULL, brand) AS brand
FROM products, (VALUES ('v1'), ('v2'), ('latest')) names(read_as)"""

PRICED_ITEMS = f"{LIVE_MODELS} FROM order_items_products"

ORDER_DEPARTMENT_SALES = f"""{BACKFILLED_MODELS},
departments AS (
    SELECT DISTINCT product_department AS department, 'total_sold_' || lower(department) || 'swear' AS column_name
    FROM order_items_products WHERE department IS NOT NULL)
SELECT order_id, column_name, sum(if(product_department = department, item_sale_price, 0)) AS amount
FROM order_items_products, departments
WHERE (SELECT count(*) = count(DISTINCT column_name) FROM departments) GROUP BY ALL"""

INCREMENTALLY_LOADED_EVENTS = f"{_event_loads_sql(*_EVENT_LOAD_DATES)} FROM loaded"

MISSED_EVENTS = f"""{_event_loads_sql(*_EVENT_LOAD_DATES)},
source AS (FROM {_event_source_sql("2025-04-01")} WHERE event_id IS NOT NULL),
differing AS (SELECT * EXCLUDE (loaded_at) FROM source EXCEPT FROM loaded)
SELECT event_id,
    CASE WHEN n IS NULL THEN 'lost' WHEN n > 1 THEN 'duplicated' ELSE 'stale' END AS problem, created_at, loaded_at
FROM source LEFT JOIN (SELECT event_id, count(*) AS n FROM loaded GROUP BY 1) USING (event_id)
WHERE n > 1 OR event_id IN (SELECT event_id FROM differing)"""

OUTAGE_DUPLICATES_BY_DAY = f"""{_event_loads_sql("2025-03-26", "2025-04-01")}
SELECT created_at::DATE AS event_date, count(copies) AS stored_rows, count(*) FILTER (copies > 1) AS repeated_rows,
    count(*) - count(copies) AS refreshed_rows
FROM (
    SELECT created_at, count(event_id) OVER (PARTITION BY event_id) AS copies FROM loaded
    UNION ALL SELECT created_at, NULL FROM {_event_source_sql("2025-04-01")})
GROUP BY 1"""

EVENTS_AFTER_TWO_LOADS = f"{_event_loads_sql('2025-03-29', '2025-04-01')} SELECT {_EVENT_COMPARISON_COLUMNS} FROM loaded"

EVENTS_AFTER_COLUMN_CHANGE = f"""{_event_loads_sql("2025-03-29", "2025-04-01")},
kept AS (SELECT *, created_at >= {_midnight_sql("2025-03-25")} AS recent FROM run_0, newest_0 WHERE newest IS NOT NULL)
SELECT t.event_id, t.user_id, t.created_at, t.city, s.postal_code, t.web_link, t.brand_name
FROM taken_0 t LEFT JOIN kept s ON s.event_id = t.event_id AND recent
UNION ALL
SELECT event_id, user_id, created_at, city, postal_code, web_link, NULL
FROM kept s WHERE NOT EXISTS (FROM taken_0 t WHERE s.event_id = t.event_id AND recent)"""

EVENTS_MERGED_BY_ARRIVAL = f"""
WITH batched AS (
    SELECT *, 1 + (loaded_at >= {_midnight_sql("2025-03-23")})::BIGINT + (loaded_at >= {_midnight_sql("2025-03-29")})::BIGINT
        AS batch
    FROM web_events)
SELECT {_EVENT_COMPARISON_COLUMNS}, first_batch, last_batch
FROM (
    SELECT {EVENT_COLUMNS}, if(id IS NULL, batch, min(batch) OVER (PARTITION BY id)) AS first_batch,
        batch AS last_batch
    FROM batched QUALIFY id IS NULL OR {IS_LATEST_DELIVERY})"""

CENTER_VERSIONS = """
WITH observed AS (
    FROM center_extracts WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, extracted_at ORDER BY name DESC, latitude DESC, longitude DESC) = 1),
changed AS (
    FROM observed WINDOW w AS (PARTITION BY id ORDER BY extracted_at)
    QUALIFY row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w
        OR latitude IS DISTINCT FROM lag(latitude) OVER w OR longitude IS DISTINCT FROM lag(longitude) OVER w)
SELECT id, name, latitude, longitude, md5(id || '|' || epoch_us(extracted_at)) AS scd_id, extracted_at AS updated_at,
    extracted_at AS valid_from, lead(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at) AS valid_to
FROM changed"""

MIGRATED_CENTER_VERSIONS = f"""
WITH center_extracts AS (
    FROM main.center_extracts
    UNION ALL
    SELECT id, name, latitude, longitude, valid_from FROM center_history_archive
    WHERE valid_from < (SELECT coalesce(min(extracted_at), 'infinity') FROM main.center_extracts))
SELECT id, name, latitude, longitude, valid_from, valid_to FROM ({CENTER_VERSIONS})"""

PRODUCT_VERSIONS_BY_UPDATE = """
WITH observed AS (
    FROM product_extracts WHERE id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, extracted_at
        ORDER BY updated_at DESC, cost DESC, retail_price DESC, department DESC, brand DESC) = 1)
SELECT id, cost, retail_price, department, brand, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to
FROM observed o
WHERE NOT EXISTS (
    FROM observed e WHERE e.id = o.id AND e.extracted_at < o.extracted_at AND e.updated_at >= o.updated_at)"""

_RUN_NUMBER_SQL = f"1 + (loaded_at >= {_midnight_sql('2025-02-01')})::BIGINT + (loaded_at >= {_midnight_sql('2025-03-01')})::BIGINT"
INCREMENTAL_MART_ROWS = f"""
WITH totals AS (
    SELECT order_id, sum(sale_price) AS total_sale_price, sum(sale_price - cost) AS total_profit,
        max({_RUN_NUMBER_SQL}) AS items_run
    FROM order_items i LEFT JOIN products p ON p.id = i.product_id GROUP BY 1),
firsts AS (
    SELECT user_id, created_at AS first_at, {_RUN_NUMBER_SQL} AS first_run FROM shop_orders WHERE created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, loaded_at) = 1)
SELECT order_id, created_at AS order_created_at, total_sale_price, total_profit,
    (epoch_us(created_at) - epoch_us(first_at)) // 86400000000 AS days_since_first_order,
    greatest({_RUN_NUMBER_SQL}, items_run, first_run) AS refreshed_run
FROM shop_orders LEFT JOIN totals USING (order_id) LEFT JOIN firsts USING (user_id)"""
