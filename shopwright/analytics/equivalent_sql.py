"""Reference implementations of the reports in DuckDB SQL over the raw tables, used to test the Spark code.

These queries favor simplicity, using full-partition windows and all-pairs joins, and only suit small datasets.
"""

from shopwright.models.equivalent_sql import BRAND_OF_URI, CURRENT_EVENTS
from shopwright.sources.equivalent_sql import CENTER_SEED_RECORDS

_MONTH = "date_trunc('month', created_at)::DATE"

_ORDER_LINES = """
lines AS (
    SELECT o.order_id, o.user_id, created_at, status, product_id, sale_price, cost, retail_price, department, brand,
        i.order_id IS NOT NULL AS is_item
    FROM shop_orders o LEFT JOIN order_items i ON i.order_id = o.order_id
    LEFT JOIN products p ON p.id = i.product_id)"""

_METRICS = """
    count(DISTINCT order_id) AS order_count, coalesce(sum(sale_price), 0) AS revenue,
    coalesce(sum(sale_price - cost), 0) AS profit, revenue / nullif(order_count, 0) AS average_order_value,
    profit / nullif(revenue, 0) AS margin"""

_ORDERS_WITH_REVENUE = """
valued AS (
    SELECT *, (SELECT sum(sale_price) FROM order_items i WHERE i.order_id = o.order_id) AS order_value
    FROM shop_orders o)"""

_SESSION_EVENTS = f"""
session_events AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY created_at, id) AS place
    FROM ({CURRENT_EVENTS}) WHERE session_id IS NOT NULL AND created_at IS NOT NULL)"""

DAILY_METRICS = f"""
WITH {_ORDER_LINES},
days AS (
    SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))::DATE AS order_date
    FROM shop_orders)
SELECT *, sum(revenue) OVER (ORDER BY order_date ROWS 27 PRECEDING) AS revenue_28d
FROM (SELECT order_date, {_METRICS} FROM days LEFT JOIN lines ON created_at::DATE = order_date GROUP BY 1)"""

METRICS_CUBE = f"""
WITH {_ORDER_LINES}
SELECT grouping(order_month) = 0 AS by_month, grouping(order_status) = 0 AS by_status,
    grouping(on_weekend) = 0 AS by_weekend, order_month, order_status, on_weekend, {_METRICS}
FROM (SELECT *, {_MONTH} AS order_month, status AS order_status, isodow(created_at) >= 6 AS on_weekend FROM lines)
GROUP BY CUBE (order_month, order_status, on_weekend) HAVING count(*) > 0"""

COHORT_RETENTION = f"""
WITH {_ORDERS_WITH_REVENUE},
dated AS (
    SELECT *, min(created_at) OVER (PARTITION BY user_id) AS first_at,
        date_trunc('month', first_at)::DATE AS cohort_month,
        (epoch_us(created_at) - epoch_us(first_at)) // 86400000000 // 30 AS period_number
    FROM valued WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
cohorts AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM dated GROUP BY 1),
periods AS (
    SELECT cohort_month, period_number, count(DISTINCT user_id) AS active_users,
        coalesce(sum(order_value), 0) AS revenue
    FROM dated GROUP BY ALL)
SELECT cohort_month, period_number, active_users, cohort_users, active_users / cohort_users AS retention, revenue,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY period_number) / cohort_users AS cumulative_revenue_per_user
FROM periods JOIN cohorts USING (cohort_month)"""

CUSTOMER_SCORES = f"""
WITH {_ORDERS_WITH_REVENUE}
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER () AS recency_score,
    1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
    1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS spend_score
FROM (
    SELECT user_id, min(created_at) AS first_order_at, max(created_at) AS last_order_at, count(*) AS order_count,
        round(coalesce(sum(order_value), 0), 2) AS revenue
    FROM valued WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1)"""

BEST_SELLERS = f"""
WITH {_ORDER_LINES}
SELECT order_month, department,
    row_number() OVER (PARTITION BY order_month, department ORDER BY revenue DESC, product_id) AS sales_rank,
    product_id, units, revenue, profit
FROM (
    SELECT {_MONTH} AS order_month, department, product_id, count(*) AS units,
        round(coalesce(sum(sale_price), 0), 2) AS revenue, coalesce(sum(sale_price - cost), 0) AS profit
    FROM lines WHERE created_at IS NOT NULL AND department IS NOT NULL GROUP BY 1, 2, 3)
QUALIFY sales_rank <= 10"""

BRAND_EARNINGS = f"""
WITH {_ORDER_LINES}
SELECT brand, department, count(*) AS units, count(*) FILTER (status = 'Returned') AS returned_units,
    returned_units / units AS return_rate, coalesce(sum(sale_price), 0) AS revenue,
    coalesce(sum(retail_price - sale_price), 0) AS discount, coalesce(sum(sale_price - cost), 0) AS profit,
    coalesce(sum(sale_price - cost) FILTER (status IS DISTINCT FROM 'Returned'), 0) AS kept_profit,
    count(*) FILTER (sale_price IS NULL OR cost IS NULL) AS units_without_profit
FROM lines WHERE is_item AND status IS DISTINCT FROM 'Cancelled' GROUP BY 1, 2"""

BRAND_INTEREST = f"""
WITH {_ORDER_LINES},
activity AS (
    SELECT created_at, regexp_extract({BRAND_OF_URI}, '^[^/?]*') AS brand, session_id, NULL AS sale_price,
        true AS is_view
    FROM ({CURRENT_EVENTS})
    UNION ALL SELECT created_at, brand, NULL, sale_price, false FROM lines)
SELECT {_MONTH} AS activity_month, replace(lower(brand), ' ', '') AS brand_key, count(*) FILTER (is_view) AS views,
    count(DISTINCT session_id) AS viewing_sessions, count(*) FILTER (NOT is_view) AS units,
    coalesce(sum(sale_price), 0) AS revenue
FROM activity WHERE activity_month IS NOT NULL AND brand_key <> '' GROUP BY 1, 2"""

PRODUCT_PAIRS = """
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders, a.orders AS orders_a,
    b.orders AS orders_b, count(*) / a.orders AS confidence,
    count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3"""

MARGINS_AT_ORDER_TIME = """
SELECT i.id AS order_item_id, product_id, order_created_at, extracted_at AS version_at, cost AS product_cost,
    retail_price AS product_retail_price, sale_price - cost AS item_profit, retail_price - sale_price AS item_discount
FROM order_items i
LEFT JOIN (SELECT order_id, min(created_at) AS order_created_at FROM shop_orders GROUP BY 1) USING (order_id)
LEFT JOIN LATERAL (
    FROM product_extracts p WHERE p.id = product_id AND extracted_at <= order_created_at
    ORDER BY extracted_at DESC, cost DESC, retail_price DESC LIMIT 1) ON true"""

LEAD_TIMES = f"""
WITH durations AS (
    SELECT {_MONTH} AS order_month, stage, (epoch_us(ends) - epoch_us(starts)) / 3.6e9 AS hours
    FROM shop_orders, (VALUES
        ('ship', created_at, shipped_at), ('deliver', shipped_at, delivered_at), ('return', delivered_at, returned_at)
    ) stages(stage, starts, ends)
    WHERE created_at IS NOT NULL AND hours IS NOT NULL),
summary AS (
    SELECT order_month, stage, count(*) FILTER (hours >= 0) AS measured, count(*) FILTER (hours < 0) AS out_of_order,
        avg(hours) FILTER (hours >= 0) AS mean_hours, list(hours ORDER BY hours) FILTER (hours >= 0) AS sorted
    FROM durations GROUP BY 1, 2)
SELECT * EXCLUDE (sorted), sorted[(measured + 1) // 2] AS median_hours, sorted[(9 * measured + 9) // 10] AS p90_hours
FROM summary"""

DAILY_BACKLOG = """
WITH live AS (
    SELECT created_at::DATE AS created, coalesce(shipped_at::DATE, 'infinity') AS shipped,
        coalesce(delivered_at::DATE, 'infinity') AS delivered
    FROM shop_orders WHERE created_at IS NOT NULL AND status IS DISTINCT FROM 'Cancelled'),
days AS (SELECT unnest(generate_series(min(created), max(created), INTERVAL 1 DAY))::DATE AS today FROM live)
SELECT today AS backlog_date, count(*) FILTER (shipped > today AND delivered > today) AS awaiting_shipment,
    count(*) FILTER (shipped <= today AND delivered > today) AS in_transit,
    count(*) FILTER (shipped > today AND delivered > today AND created <= today - 7) AS overdue
FROM days JOIN live ON created <= today GROUP BY 1"""

CURRENT_CENTERS = f"""
SELECT *, id IS NOT NULL AND count(DISTINCT origin) OVER (PARTITION BY id) = 2 AS id_clash
FROM (
    SELECT id, name, latitude, longitude, 'source' AS origin FROM center_extracts
    WHERE extracted_at = (SELECT max(extracted_at) FROM center_extracts)
    UNION ALL SELECT *, 'seed' FROM ({CENTER_SEED_RECORDS}))"""

CENTER_CHANGES = """
WITH observed AS (
    FROM center_extracts WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, extracted_at ORDER BY name DESC, latitude DESC, longitude DESC) = 1),
steps AS (
    SELECT extracted_at AS later, lag(extracted_at) OVER (ORDER BY extracted_at) AS earlier
    FROM (SELECT DISTINCT extracted_at FROM center_extracts) QUALIFY earlier IS NOT NULL),
o AS (FROM observed JOIN steps ON extracted_at = earlier),
n AS (FROM observed JOIN steps ON extracted_at = later)
SELECT id, later AS extracted_at,
    CASE WHEN o.extracted_at IS NULL THEN 'added' WHEN n.extracted_at IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    o.name AS old_name, n.name AS new_name, o.latitude AS old_latitude, n.latitude AS new_latitude,
    o.longitude AS old_longitude, n.longitude AS new_longitude
FROM o FULL JOIN n USING (id, later)
WHERE change_type <> 'changed' OR o.name IS DISTINCT FROM n.name OR o.latitude IS DISTINCT FROM n.latitude
    OR o.longitude IS DISTINCT FROM n.longitude"""

SESSION_SUMMARIES = f"""
WITH {_SESSION_EVENTS}
SELECT session_id, last(user_id ORDER BY place) FILTER (user_id IS NOT NULL) AS user_id,
    min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS event_count,
    first(traffic_source ORDER BY place) AS traffic_source, first(uri ORDER BY place) AS landing_link,
    last(uri ORDER BY place) AS exit_link, count(*) FILTER (event_type = 'purchase') > 0 AS purchased,
    greatest(max(sequence_number), 0) - count(DISTINCT sequence_number) FILTER (sequence_number > 0) AS missing_events
FROM session_events GROUP BY 1"""

DAILY_CONVERSION = f"""
SELECT started_at::DATE AS session_date, traffic_source, count(*) AS sessions,
    count(*) FILTER (purchased) AS converted_sessions, count(*) FILTER (event_count = 1) AS bounced_sessions,
    converted_sessions / sessions AS conversion_rate
FROM ({SESSION_SUMMARIES}) GROUP BY 1, 2"""

FUNNEL_COUNTS = f"""
WITH {_SESSION_EVENTS},
product AS (SELECT DISTINCT ON (session_id) * FROM session_events WHERE event_type = 'product' ORDER BY place),
cart AS (
    SELECT DISTINCT ON (e.session_id) e.* FROM session_events e JOIN product p USING (session_id)
    WHERE e.event_type = 'cart' AND e.place > p.place ORDER BY e.place),
purchase AS (
    SELECT DISTINCT ON (e.session_id) e.* FROM session_events e JOIN cart c USING (session_id)
    WHERE e.event_type = 'purchase' AND e.place > c.place ORDER BY e.place)
SELECT s.traffic_source, count(*) AS sessions, count(product.id) AS reached_product, count(cart.id) AS reached_cart,
    count(purchase.id) AS reached_purchase,
    avg((epoch_us(purchase.created_at) - epoch_us(product.created_at)) / 1e6) AS mean_seconds_to_purchase
FROM session_events s
LEFT JOIN product USING (session_id) LEFT JOIN cart USING (session_id) LEFT JOIN purchase USING (session_id)
WHERE s.place = 1 GROUP BY 1"""

LAST_TOUCHES = f"""
WITH {_ORDERS_WITH_REVENUE}, touches AS (FROM ({CURRENT_EVENTS}) WHERE traffic_source IS NOT NULL)
SELECT order_id, o.user_id, id AS touch_event_id, touch.created_at AS touch_at, traffic_source, order_value AS revenue
FROM valued o LEFT JOIN LATERAL (
    FROM touches t
    WHERE t.user_id = o.user_id AND t.created_at BETWEEN o.created_at - INTERVAL 168 HOUR AND o.created_at
    ORDER BY t.created_at DESC, id DESC LIMIT 1) touch ON true"""

LATENESS_PROFILE = """
WITH kinds AS (
    SELECT *, if(row_number() OVER (PARTITION BY id ORDER BY loaded_at, delivery_id) = 1, 'first', 'repeat')
        AS delivery_kind
    FROM (SELECT DISTINCT * FROM web_events WHERE id IS NOT NULL))
SELECT delivery_kind, greatest(epoch_us(loaded_at) - epoch_us(created_at), 0) // 86400000000 AS delay_days,
    count(*) AS deliveries,
    sum(count(*)) OVER (PARTITION BY delivery_kind ORDER BY delay_days)
        / sum(count(*)) OVER (PARTITION BY delivery_kind) AS cumulative_share
FROM kinds WHERE created_at IS NOT NULL GROUP BY 1, 2"""

LOOKBACK_LOSSES = """
WITH dated AS (
    SELECT DISTINCT delivery_id, created_at, loaded_at::DATE AS loaded_on FROM web_events WHERE created_at IS NOT NULL),
judged AS (SELECT *, (SELECT max(created_at) FROM dated e WHERE e.loaded_on < d.loaded_on) AS newest FROM dated d)
SELECT lookback_days, count(*) FILTER (created_at <= newest - to_hours(24 * lookback_days)) AS missed_deliveries,
    missed_deliveries / count(*) AS missed_share
FROM judged, range(1, 15) lookbacks(lookback_days) GROUP BY 1"""

VOLUME_ANOMALIES = f"""
WITH seen AS (
    SELECT traffic_source, date_trunc('hour', created_at) AS hour_start, id FROM ({CURRENT_EVENTS})
    WHERE created_at IS NOT NULL AND traffic_source IS NOT NULL),
hours AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM seen),
counts AS (
    SELECT traffic_source, hour_start, count(id) AS event_count
    FROM (FROM hours, (SELECT DISTINCT traffic_source FROM seen)) LEFT JOIN seen USING (traffic_source, hour_start)
    GROUP BY 1, 2)
SELECT c.traffic_source, c.hour_start, c.event_count, avg(b.event_count) AS expected,
    stddev_samp(b.event_count) AS spread, (c.event_count - expected) / greatest(spread, 1) AS score,
    round(abs(score), 6) > 4 AS is_anomaly
FROM counts c
JOIN (SELECT * REPLACE (hour_start + to_hours(24 * later) AS hour_start) FROM counts, range(1, 8) days(later)) b
    USING (traffic_source, hour_start)
GROUP BY 1, 2, 3 HAVING count(*) = 7"""
