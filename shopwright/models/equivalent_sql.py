"""Reference implementation of the data model in DuckDB SQL over the raw tables, used to test the Spark code."""

_BACKFILLS = {
    "shop_orders": "order_backfill",
    "order_items": "order_item_backfill",
    "products": "product_backfill",
}

LIVE = "WITH " + ", ".join(f"raw_{name} AS (FROM {name})" for name in _BACKFILLS)
BACKFILLED = "WITH " + ", ".join(
    f"raw_{name} AS (FROM {name} UNION ALL FROM {backfill})"
    for name, backfill in _BACKFILLS.items()
)

BRAND_OF_URI = "nullif(regexp_extract(uri, '.+/brand/(.+)', 1), '')"

IS_LATEST_DELIVERY = (
    "row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, delivery_id DESC) = 1"
)

CURRENT_EVENTS = f"FROM web_events WHERE id IS NOT NULL QUALIFY {IS_LATEST_DELIVERY}"

EVENT_COLUMNS = f"""
    id AS event_id, user_id, sequence_number, session_id, created_at, ip_address, city, state, postal_code,
    browser, traffic_source, uri AS web_link, event_type, {BRAND_OF_URI} AS brand_name"""

STAGED_EVENTS = (
    f"SELECT {EVENT_COLUMNS} FROM web_events QUALIFY id IS NULL OR {IS_LATEST_DELIVERY}"
)

_MODELS = """
stg_orders AS (
    SELECT order_id, user_id, created_at, returned_at, delivered_at, shipped_at, status,
        num_of_item AS num_items_ordered
    FROM raw_shop_orders),
stg_order_items AS (
    SELECT id AS order_item_id, order_id, user_id, product_id, sale_price AS item_sale_price FROM raw_order_items),
stg_products AS (SELECT id AS product_id, cost, retail_price, department, brand FROM raw_products),
order_items_products AS (
    SELECT i.*, department AS product_department, cost AS product_cost, retail_price AS product_retail_price,
        item_sale_price - cost AS item_profit, retail_price - item_sale_price AS item_discount
    FROM stg_order_items i LEFT JOIN stg_products USING (product_id)),
order_totals AS (
    SELECT order_id, sum(item_sale_price) AS total_sale_price, sum(product_cost) AS total_product_cost,
        sum(item_profit) AS total_profit, sum(item_discount) AS total_discount,
        sum(CASE product_department WHEN 'Men' THEN item_sale_price ELSE 0 END) AS total_sold_menswear,
        sum(CASE product_department WHEN 'Women' THEN item_sale_price ELSE 0 END) AS total_sold_womenswear
    FROM order_items_products GROUP BY ALL),
dated_orders AS (
    SELECT *,
        CASE WHEN user_id IS NOT NULL THEN min(created_at) OVER (PARTITION BY user_id) END AS first_order_created_at,
        (epoch_us(created_at) - epoch_us(first_order_created_at)) // 86400000000 AS days_since_first_order
    FROM stg_orders),
dim_orders AS (
    SELECT order_id, created_at AS order_created_at, isodow(created_at) >= 6 AS order_was_created_on_weekend,
        shipped_at AS order_shipped_at, delivered_at AS order_delivered_at, returned_at AS order_returned_at,
        status AS order_status, num_items_ordered, t.* EXCLUDE (order_id), days_since_first_order
    FROM dated_orders LEFT JOIN order_totals t USING (order_id))
"""
LIVE_MODELS = f"{LIVE}, {_MODELS}"
BACKFILLED_MODELS = f"{BACKFILLED}, {_MODELS}"

ORDER_MART = f"{LIVE_MODELS} FROM dim_orders"

ORDER_TOTALS = f"{LIVE_MODELS} SELECT * EXCLUDE (total_sold_menswear, total_sold_womenswear) FROM order_totals"

ORDERS_WITH_FIRST_ORDER = f"""{LIVE_MODELS}
SELECT order_id, user_id, created_at, first_order_created_at, days_since_first_order FROM dated_orders"""

FIRST_ORDERS = f"""{BACKFILLED_MODELS}
SELECT user_id, min(created_at) AS first_order_created_at FROM stg_orders GROUP BY ALL"""

AUTO_STAGED_ITEMS = "SELECT id AS order_item_id, * EXCLUDE (id) FROM order_items"

UPPER_CASE_TOTALS = f"""{LIVE_MODELS}
SELECT order_id, total_sale_price AS TOTAL_SALE_PRICE, total_product_cost AS TOTAL_PRODUCT_COST,
    total_profit AS TOTAL_PROFIT, total_discount AS TOTAL_DISCOUNT, total_sold_menswear AS TOTAL_SOLD_MENSWEAR,
    total_sold_womenswear AS TOTAL_SOLD_WOMENSWEAR
FROM dim_orders"""

RANKED_COLUMN_VALUES = f"""{LIVE_MODELS},
counts AS (
    SELECT 'order_status' AS column_name, status AS column_value, count(*) AS occurrences FROM stg_orders GROUP BY 2
    UNION ALL SELECT 'product_department', product_department, count(*) FROM order_items_products GROUP BY 2)
SELECT *,
    row_number() OVER (PARTITION BY column_name ORDER BY occurrences DESC, column_value NULLS LAST) AS frequency_rank
FROM counts"""

LINK_BRANDS = f"""
SELECT uri AS web_link, {BRAND_OF_URI} AS brand_name, count(*) AS deliveries FROM web_events GROUP BY uri"""

CENTERS_BY_QUARTER = """
SELECT as_of, id, name, latitude, longitude, valid_from, count(*) OVER (PARTITION BY as_of, id) AS versions
FROM center_history_archive, generate_series(
    TIMESTAMPTZ '2023-10-01 00:00:00+00', TIMESTAMPTZ '2025-04-01 00:00:00+00', INTERVAL 3 MONTH) q(as_of)
WHERE id IS NOT NULL AND valid_from <= as_of AND (valid_to IS NULL OR valid_to > as_of)
QUALIFY row_number() OVER (
    PARTITION BY as_of, id ORDER BY valid_from DESC, name DESC, latitude DESC, longitude DESC) = 1"""
