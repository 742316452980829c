"""DuckDB reference queries used in tests: the expected output of the streaming jobs once all input is processed."""

from shopwright.models.equivalent_sql import BRAND_OF_URI, LIVE_MODELS
from shopwright.quality.equivalent_sql import FRESHNESS_RESULTS

_WITHIN_ALLOWED_LATENESS = "loaded_at <= created_at + INTERVAL 72 HOUR"

_COUNTED_EVENTS_CTE = f"""
WITH counted AS (
    FROM web_events WHERE id IS NOT NULL AND {_WITHIN_ALLOWED_LATENESS}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at, delivery_id) = 1)"""

ROUTED_DELIVERIES = """
WITH days AS (SELECT loaded_at::DATE AS loaded_on, max(created_at) AS newest FROM web_events GROUP BY 1)
SELECT *,
    CASE WHEN event_id IS NULL THEN 'null_id' WHEN created_at IS NULL THEN 'null_time'
        WHEN created_at <= cutoff THEN 'too_late' END AS reason
FROM (
    SELECT DISTINCT delivery_id, id AS event_id, created_at, loaded_at,
        (SELECT max(newest) FROM days WHERE loaded_on < loaded_at::DATE) - INTERVAL 72 HOUR AS cutoff
    FROM web_events)
WHERE reason IS NOT NULL"""

PRICE_VERSIONS = """
WITH observed AS (
    FROM product_extracts WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, extracted_at ORDER BY cost DESC, retail_price DESC) = 1),
changed AS (
    FROM observed WINDOW w AS (PARTITION BY id ORDER BY extracted_at)
    QUALIFY row_number() OVER w = 1 OR cost IS DISTINCT FROM lag(cost) OVER w
        OR retail_price IS DISTINCT FROM lag(retail_price) OVER w)
SELECT id, row_number() OVER v AS version_number, cost, retail_price, extracted_at AS valid_from,
    lead(extracted_at) OVER v AS valid_to
FROM changed WINDOW v AS (PARTITION BY id ORDER BY extracted_at)"""

HOURLY_BRAND_VIEWS = f"""{_COUNTED_EVENTS_CTE}
SELECT date_trunc('hour', created_at) AS hour_start, {BRAND_OF_URI} AS brand_name, count(*) AS views,
    count(user_id) AS signed_in_views
FROM counted WHERE brand_name IS NOT NULL GROUP BY 1, 2"""

VISITS = f"""{_COUNTED_EVENTS_CTE},
marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) + INTERVAL 30 MINUTE
        AS after_pause
    FROM counted WHERE user_id IS NOT NULL)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS event_count,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY created_at) AS visit FROM marked)
GROUP BY user_id, visit"""

ABANDONED_SESSIONS = f"""{_COUNTED_EVENTS_CTE},
sessions AS (
    SELECT session_id, max(user_id) AS user_id, max(created_at) FILTER (event_type = 'cart') AS last_cart_at,
        count(*) FILTER (event_type = 'cart') AS cart_events
    FROM counted WHERE session_id IS NOT NULL GROUP BY 1)
FROM sessions s
WHERE cart_events > 0 AND NOT EXISTS (
    FROM counted c WHERE c.session_id = s.session_id AND event_type = 'purchase'
        AND created_at BETWEEN last_cart_at AND last_cart_at + INTERVAL 60 MINUTE)"""

RUNNING_ORDER_TOTALS = f"""{LIVE_MODELS}
SELECT * EXCLUDE (total_sold_menswear, total_sold_womenswear)
FROM (SELECT order_id, count(*) AS item_count FROM order_items_products GROUP BY 1)
JOIN order_totals USING (order_id)"""

PURCHASES_WITH_ORDERS = f"""{_COUNTED_EVENTS_CTE}
SELECT id AS event_id, p.user_id, p.created_at AS purchased_at, o.created_at IS NOT NULL AS has_order, order_id,
    o.created_at AS order_created_at
FROM counted p LEFT JOIN (FROM shop_orders WHERE {_WITHIN_ALLOWED_LATENESS}) o
    ON o.user_id = p.user_id AND o.created_at BETWEEN p.created_at AND p.created_at + INTERVAL 10 MINUTE
WHERE event_type = 'purchase'"""

HOURLY_KEY_CHECK_RESULTS = """
SELECT date_trunc('hour', loaded_at) AS hour_start, count(*) AS row_count, count(*) - count(id) AS null_ids,
    count(*) - count(created_at) AS null_times, count(*) FILTER (created_at > loaded_at) AS future_rows,
    count(id) FILTER (place > 1) AS repeated_rows,
    CASE WHEN null_ids > 0 THEN 'error' WHEN null_times + future_rows + repeated_rows > 0 THEN 'warn' ELSE 'pass' END
        AS status
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at) AS place FROM web_events) GROUP BY 1"""

STALE_HOURS = f"""
WITH hours AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min(loaded_at)) + INTERVAL 1 HOUR, max(loaded_at), INTERVAL 1 HOUR)) AS checked_at
    FROM web_events)
FROM ({FRESHNESS_RESULTS}) WHERE status <> 'pass'"""
