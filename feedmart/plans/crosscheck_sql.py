"""Cross-check SQL (DuckDB dialect) for the staging tables, models, marts and audits.

Written independently of the Spark plans, as a second statement of the same
rules: rates come from ``ASOF JOIN``, money is rounded half-even on integer
cents, the deletion cascade is a range join, and top-1 picks use
``row_number``. The feed tables are expected as views under their own names.
Tests compare the Spark jobs with these queries on small inputs.
"""

from __future__ import annotations


def _half_even(a: str, b: str) -> str:
    """SQL for a / b rounded half-even to an integer (a, b integer expressions, b > 0)."""
    return (f"(sign({a}) * (abs({a}) // ({b}) + CASE WHEN 2 * (abs({a}) % ({b})) > ({b}) "
            f"OR (2 * (abs({a}) % ({b})) = ({b}) AND (abs({a}) // ({b})) % 2 = 1) THEN 1 ELSE 0 END))")


def _half_up(a: str, b: str) -> str:
    """SQL for a / b rounded half away from zero to an integer (b > 0)."""
    return (f"(sign({a}) * (abs({a}) // ({b}) + CASE WHEN 2 * (abs({a}) % ({b})) >= ({b}) THEN 1 ELSE 0 END))")


# Staging as common table expressions; every query below starts with it.
STAGING_CTES = r"""
WITH meta AS (SELECT max(as_of_utc) AS t FROM extract_meta),
prof_ranked AS (
  SELECT v.customer_id, v.email, v.segment, v.region,
         row_number() OVER (PARTITION BY v.customer_id
                            ORDER BY v.valid_from DESC, v.email, v.segment, v.region) AS rn
  FROM customer_versions v, meta WHERE v.valid_from < meta.t),
prof AS (SELECT customer_id, email, segment, region FROM prof_ranked WHERE rn = 1),
status_ranked AS (
  SELECT e.customer_id, e.event_type, e.committed_at,
         row_number() OVER (PARTITION BY e.customer_id
                            ORDER BY e.committed_at DESC, (e.event_type = 'deleted') DESC) AS rn
  FROM customer_status_events e, meta WHERE e.committed_at < meta.t),
acct AS (
  SELECT p.*, coalesce(s.event_type = 'deleted', false) AS is_deleted,
         CASE WHEN s.event_type = 'deleted' THEN s.committed_at END AS deleted_at
  FROM prof p LEFT JOIN (SELECT * FROM status_ranked WHERE rn = 1) s USING (customer_id)),
canon AS (SELECT lower(email) AS email_key, min(customer_id) AS canonical_id
          FROM acct WHERE NOT is_deleted GROUP BY 1),
mmap AS (SELECT a.customer_id AS member_id, c.email_key, c.canonical_id
         FROM acct a JOIN canon c ON lower(a.email) = c.email_key),
stg_customers AS (
  SELECT a.customer_id, a.email, a.segment, a.region, CAST(NULL AS VARCHAR) AS last_login_ip
  FROM acct a JOIN canon c ON a.customer_id = c.canonical_id
  UNION ALL SELECT 0, 'guest', NULL, NULL, NULL),
fx AS (SELECT DISTINCT currency, rate_date, rate_to_eur FROM fx_daily),
lines_base AS (
  SELECT l.order_line_id, l.order_id, l.sku, l.quantity, l.unit_price_minor, l.discount_minor, l.currency,
         c.exponent,
         CAST(((o.committed_at AT TIME ZONE 'Europe/Berlin') - INTERVAL 16 HOUR) AS DATE) AS fxd
  FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
  JOIN currencies c ON l.currency = c.code, meta
  WHERE l.committed_at < meta.t),
lines_rated AS (
  SELECT b.*, CASE WHEN b.currency = 'EUR' THEN CAST(1 AS DECIMAL(12,6)) ELSE f.rate_to_eur END AS rate
  FROM lines_base b ASOF LEFT JOIN fx f ON b.currency = f.currency AND b.fxd >= f.rate_date),
lines_int AS (
  SELECT *, (CAST(unit_price_minor AS HUGEINT) * quantity - discount_minor)
            * CAST(rate * 1000000 AS HUGEINT) AS n,
         CAST(power(10, exponent + 4) AS HUGEINT) AS d
  FROM lines_rated),
stg_order_lines AS (
  SELECT order_line_id, order_id, sku, quantity, unit_price_minor, discount_minor, currency,
         CAST(CAST(sign(n) * (abs(n) // d + CASE WHEN 2 * (abs(n) % d) > d
                 OR (2 * (abs(n) % d) = d AND (abs(n) // d) % 2 = 1) THEN 1 ELSE 0 END)
              AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS net_eur
  FROM lines_int),
pay_base AS (
  SELECT p.*, c.exponent,
         CAST(((p.committed_at AT TIME ZONE 'Europe/Berlin') - INTERVAL 16 HOUR) AS DATE) AS fxd
  FROM payment_events p LEFT JOIN currencies c ON p.currency = c.code, meta
  WHERE p.committed_at < meta.t),
pay_rated AS (
  SELECT b.*, CASE WHEN b.exponent IS NULL THEN NULL WHEN b.currency = 'EUR' THEN CAST(1 AS DECIMAL(12,6))
                   ELSE f.rate_to_eur END AS rate
  FROM pay_base b ASOF LEFT JOIN fx f ON b.currency = f.currency AND b.fxd >= f.rate_date),
pay_int AS (
  SELECT *, CAST(amount_minor AS HUGEINT) * CAST(rate * 1000000 AS HUGEINT) AS n,
         CAST(power(10, exponent + 4) AS HUGEINT) AS d
  FROM pay_rated),
pay_all AS (
  SELECT payment_id, order_id, kind, amount_minor, currency, exponent,
         CAST(CAST(sign(n) * (abs(n) // d + CASE WHEN 2 * (abs(n) % d) > d
                 OR (2 * (abs(n) % d) = d AND (abs(n) // d) % 2 = 1) THEN 1 ELSE 0 END)
              AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS amount_eur,
         occurred_at, committed_at
  FROM pay_int),
stg_payments AS (
  SELECT payment_id, order_id, kind, amount_minor, currency, amount_eur,
         occurred_at AT TIME ZONE 'Europe/Berlin' AS occurred_at,
         committed_at AT TIME ZONE 'Europe/Berlin' AS committed_at
  FROM pay_all WHERE exponent IS NOT NULL),
vis_orders AS (SELECT o.* FROM shop_orders o, meta WHERE o.committed_at < meta.t),
life_vis AS (SELECT e.* FROM order_lifecycle_events e, meta WHERE e.committed_at < meta.t),
life_latest AS (
  SELECT order_id, state FROM (
    SELECT order_id, state, row_number() OVER (PARTITION BY order_id ORDER BY committed_at DESC, event_id DESC) AS rn
    FROM life_vis) WHERE rn = 1),
life_agg AS (
  SELECT order_id, min(committed_at) FILTER (WHERE state = 'fulfilled') AS ff,
         count(*) FILTER (WHERE state = 'cancelled') > 0 AS has_cancel
  FROM life_vis GROUP BY order_id),
pay_agg AS (
  SELECT order_id,
         coalesce(sum(amount_eur) FILTER (WHERE kind = 'capture'), 0) AS captured_eur,
         coalesce(sum(amount_eur) FILTER (WHERE kind = 'refund'), 0) AS refunded_eur,
         min(committed_at) FILTER (WHERE kind = 'capture') AS fc
  FROM pay_all GROUP BY order_id),
line_tot AS (SELECT order_id, coalesce(sum(net_eur), 0) AS total_eur FROM stg_order_lines GROUP BY order_id),
cascade AS (
  SELECT DISTINCT o.order_id
  FROM vis_orders o
  LEFT JOIN pay_agg p ON o.order_id = p.order_id
  LEFT JOIN life_agg l ON o.order_id = l.order_id
  JOIN customer_status_events d ON d.customer_id = o.customer_id AND d.event_type = 'deleted', meta
  WHERE d.committed_at > o.committed_at AND d.committed_at < meta.t
    AND (p.fc IS NULL OR d.committed_at < p.fc) AND (l.ff IS NULL OR d.committed_at < l.ff)),
order_core AS (
  SELECT o.order_id, o.customer_id AS raw_customer_id, o.guest_email, o.committed_at,
         CAST(coalesce(t.total_eur, 0) AS DECIMAL(18,2)) AS total_eur,
         CAST(coalesce(p.captured_eur, 0) AS DECIMAL(18,2)) AS captured_eur,
         CAST(coalesce(p.refunded_eur, 0) AS DECIMAL(18,2)) AS refunded_eur,
         CASE WHEN coalesce(p.refunded_eur, 0) >= coalesce(p.captured_eur, 0) AND coalesce(p.captured_eur, 0) > 0 THEN 'refunded'
              WHEN coalesce(p.refunded_eur, 0) > 0 THEN 'partially_refunded'
              WHEN coalesce(l.has_cancel, false) OR c.order_id IS NOT NULL THEN 'cancelled'
              WHEN ll.state = 'fulfilled' THEN 'shipped'
              WHEN coalesce(p.captured_eur, 0) > 0 THEN 'paid'
              ELSE 'pending' END AS status
  FROM vis_orders o
  LEFT JOIN line_tot t ON o.order_id = t.order_id
  LEFT JOIN pay_agg p ON o.order_id = p.order_id
  LEFT JOIN life_agg l ON o.order_id = l.order_id
  LEFT JOIN life_latest ll ON o.order_id = ll.order_id
  LEFT JOIN cascade c ON o.order_id = c.order_id),
stg_promo_applications AS (
  SELECT a.order_id, a.seq, a.promo_code, a.applied_at AT TIME ZONE 'Europe/Berlin' AS applied_at,
         CASE WHEN a.removed_at < meta.t THEN a.removed_at AT TIME ZONE 'Europe/Berlin' END AS removed_at
  FROM order_promo_applications a, meta WHERE a.applied_at < meta.t),
promo_win AS (
  SELECT order_id, promo_code, seq FROM (
    SELECT a.order_id, a.promo_code, a.seq,
           row_number() OVER (PARTITION BY a.order_id ORDER BY a.seq, a.applied_at, a.promo_code) AS rn
    FROM stg_promo_applications a JOIN order_core o ON a.order_id = o.order_id
    WHERE a.removed_at IS NULL AND NOT (starts_with(a.promo_code, 'PROMO-SAVE') AND o.total_eur < 40.00))
  WHERE rn = 1),
attribution AS (
  SELECT o.order_id, o.raw_customer_id,
         CASE WHEN o.raw_customer_id IS NOT NULL THEN coalesce(m.canonical_id, o.raw_customer_id)
              ELSE coalesce(g.canonical_id, 0) END AS customer_id
  FROM order_core o
  LEFT JOIN mmap m ON o.raw_customer_id = m.member_id
  LEFT JOIN canon g ON o.raw_customer_id IS NULL AND lower(o.guest_email) = g.email_key),
stg_orders AS (
  SELECT o.order_id, a.customer_id, CAST(NULL AS VARCHAR) AS channel,
         o.committed_at AT TIME ZONE 'Europe/Berlin' AS placed_at,
         o.committed_at AT TIME ZONE 'UTC' AS placed_at_utc,
         o.total_eur, o.status, w.promo_code AS promo_id
  FROM order_core o JOIN attribution a ON o.order_id = a.order_id
  LEFT JOIN promo_win w ON o.order_id = w.order_id),
stg_shipments AS (
  SELECT s.order_id, min(s.shipped_at) AT TIME ZONE 'Europe/Berlin' AS shipped_at
  FROM shipments s, meta
  WHERE s.committed_at < meta.t AND (s.cancelled_at IS NULL OR s.cancelled_at >= meta.t)
  GROUP BY s.order_id),
orders_day AS (SELECT *, CAST(placed_at AS DATE) AS day FROM stg_orders)
"""

STG_CUSTOMERS_SQL = STAGING_CTES + "SELECT * FROM stg_customers"
STG_ORDERS_SQL = STAGING_CTES + "SELECT * FROM stg_orders"
STG_ORDER_LINES_SQL = STAGING_CTES + "SELECT * FROM stg_order_lines"
STG_PAYMENTS_SQL = STAGING_CTES + "SELECT * FROM stg_payments"
STG_SHIPMENTS_SQL = STAGING_CTES + "SELECT * FROM stg_shipments"
STG_PROMO_APPLICATIONS_SQL = STAGING_CTES + "SELECT * FROM stg_promo_applications"
ACCOUNT_MERGE_MAP_SQL = STAGING_CTES + "SELECT * FROM mmap"
ORDER_ATTRIBUTION_SQL = STAGING_CTES + "SELECT * FROM attribution"
WINNING_PROMO_SQL = STAGING_CTES + "SELECT * FROM promo_win"
DELETION_CASCADE_SQL = STAGING_CTES + """
SELECT c.order_id, o.customer_id FROM cascade c JOIN shop_orders o ON c.order_id = o.order_id"""
ORDER_STATUS_SQL = STAGING_CTES + "SELECT order_id, captured_eur, refunded_eur, status FROM order_core"

MART_DAILY_REVENUE_SQL = STAGING_CTES + """
SELECT d.day, d.gross_revenue_eur, l.net_revenue_eur, d.order_count FROM
 (SELECT day, CAST(sum(total_eur) AS DECIMAL(18,2)) AS gross_revenue_eur, count(DISTINCT order_id) AS order_count
  FROM orders_day GROUP BY day) d
JOIN (SELECT o.day, CAST(sum(l.net_eur) AS DECIMAL(18,2)) AS net_revenue_eur
      FROM stg_order_lines l JOIN orders_day o ON l.order_id = o.order_id GROUP BY o.day) l ON d.day = l.day"""

MART_REVENUE_BY_DAY_CURRENCY_SQL = STAGING_CTES + """
SELECT o.day, l.currency, CAST(sum(l.net_eur) AS DECIMAL(18,2)) AS revenue_eur, count(DISTINCT l.order_id) AS order_count
FROM stg_order_lines l JOIN orders_day o ON l.order_id = o.order_id GROUP BY o.day, l.currency"""

MART_REVENUE_BY_REGION_SQL = STAGING_CTES + """
SELECT coalesce(c.region, 'UNKNOWN') AS region, count(DISTINCT o.order_id) AS order_count,
       CAST(sum(o.total_eur) AS DECIMAL(18,2)) AS revenue_eur
FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id GROUP BY 1"""

MART_CUSTOMER_SEGMENT_REVENUE_SQL = STAGING_CTES + """
SELECT coalesce(segment, 'UNKNOWN') AS segment, revenue_eur, order_count FROM (
  SELECT c.segment, CAST(sum(l.net_eur) AS DECIMAL(18,2)) AS revenue_eur, count(DISTINCT o.order_id) AS order_count
  FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
  JOIN stg_order_lines l ON l.order_id = o.order_id GROUP BY c.segment)"""

MART_CUSTOMER_LIFETIME_VALUE_SQL = STAGING_CTES + f"""
SELECT customer_id, segment, order_count, CAST(spend AS DECIMAL(18,2)) AS lifetime_spend_eur,
       CASE WHEN order_count = 0 THEN CAST(0 AS DECIMAL(18,2))
            ELSE CAST(CAST({_half_even("CAST(spend * 100 AS HUGEINT)", "order_count")} AS DECIMAL(20,0)) * 0.01
                      AS DECIMAL(18,2)) END AS avg_order_value_eur
FROM (SELECT c.customer_id, c.segment, count(o.order_id) AS order_count, coalesce(sum(o.total_eur), 0) AS spend
      FROM stg_customers c LEFT JOIN stg_orders o ON o.customer_id = c.customer_id
      WHERE c.customer_id <> 0 GROUP BY c.customer_id, c.segment)"""

MART_CUSTOMER_COHORTS_SQL = STAGING_CTES + """
SELECT f.cohort_month, count(DISTINCT o.customer_id) AS customer_count, count(DISTINCT o.order_id) AS total_orders,
       CAST(sum(o.total_eur) AS DECIMAL(18,2)) AS total_spend_eur
FROM stg_orders o JOIN (
  SELECT customer_id, CAST(date_trunc('month', placed_at) AS DATE) AS cohort_month FROM (
    SELECT customer_id, placed_at, row_number() OVER (PARTITION BY customer_id ORDER BY placed_at, order_id) AS rn
    FROM stg_orders WHERE customer_id <> 0) WHERE rn = 1) f ON o.customer_id = f.customer_id
GROUP BY f.cohort_month"""

MART_FIRST_ORDER_ANALYSIS_SQL = STAGING_CTES + """
SELECT f.customer_id, f.order_id, f.placed_at, coalesce(c.segment, 'UNKNOWN') AS segment, f.total_eur FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY placed_at, order_id) AS rn
  FROM stg_orders WHERE customer_id <> 0) f
LEFT JOIN stg_customers c ON f.customer_id = c.customer_id WHERE f.rn = 1"""

MART_GUEST_CONVERSION_SQL = STAGING_CTES + """
SELECT o.customer_id = 0 AS is_unmatched_guest,
       o.customer_id > 0 AND o.customer_id NOT IN (SELECT customer_id FROM stg_customers WHERE customer_id <> 0)
         AS is_guest_attributed,
       count(DISTINCT o.order_id) AS order_count, CAST(sum(o.total_eur) AS DECIMAL(18,2)) AS revenue_eur
FROM stg_orders o GROUP BY 1, 2"""

MART_DUPLICATE_CUSTOMERS_SQL = STAGING_CTES + """
SELECT count(DISTINCT k.cluster_key) AS duplicate_group_count, sum(k.accounts) AS total_merged_accounts,
       sum(k.n) AS remapped_order_count, CAST(sum(k.spend) AS DECIMAL(18,2)) AS remapped_revenue_eur
FROM (
  SELECT cl.cluster_key, cl.accounts, count(DISTINCT o.order_id) AS n, sum(o.total_eur) AS spend
  FROM (SELECT trim(lower(email)) AS cluster_key, count(*) AS accounts, min(customer_id) AS root
        FROM stg_customers WHERE customer_id <> 0 GROUP BY 1 HAVING count(*) >= 2) cl
  JOIN stg_orders o ON o.customer_id = cl.root GROUP BY cl.cluster_key, cl.accounts) k"""

MART_ORDER_STATUS_DISTRIBUTION_SQL = STAGING_CTES + """
SELECT status, count(DISTINCT order_id) AS order_count, CAST(sum(total_eur) AS DECIMAL(18,2)) AS total_eur
FROM stg_orders GROUP BY status"""

MART_PRODUCT_PERFORMANCE_SQL = STAGING_CTES + """
SELECT l.sku, p.category, sum(l.quantity) AS units_sold, CAST(sum(l.net_eur) AS DECIMAL(18,2)) AS revenue_eur
FROM stg_order_lines l LEFT JOIN products p ON l.sku = p.sku GROUP BY l.sku, p.category"""

MART_PROMO_PERFORMANCE_SQL = STAGING_CTES + """
SELECT a.promo_code, count(DISTINCT a.order_id) AS total_applications,
       count(*) FILTER (WHERE a.removed_at IS NULL) AS active_applications,
       CAST(coalesce(max(w.rev), 0) AS DECIMAL(18,2)) AS promo_revenue_eur
FROM stg_promo_applications a
LEFT JOIN (SELECT promo_id, sum(total_eur) AS rev FROM stg_orders WHERE promo_id IS NOT NULL GROUP BY promo_id) w
  ON a.promo_code = w.promo_id
GROUP BY a.promo_code"""

MART_REFUND_RATE_SQL = STAGING_CTES + f"""
SELECT day, captured_eur, refunded_eur,
       CASE WHEN captured_eur = 0 OR captured_eur IS NULL THEN NULL
            ELSE CAST(CAST({_half_even("CAST(refunded_eur * 100 AS HUGEINT) * 10000", "CAST(captured_eur * 100 AS HUGEINT)")}
                      AS DECIMAL(20,0)) * 0.0001 AS DECIMAL(18,4)) END AS refund_rate
FROM (SELECT o.day,
             CAST(sum(CASE WHEN p.kind = 'capture' THEN p.amount_eur ELSE 0 END) AS DECIMAL(18,2)) AS captured_eur,
             CAST(sum(CASE WHEN p.kind = 'refund' THEN p.amount_eur ELSE 0 END) AS DECIMAL(18,2)) AS refunded_eur
      FROM stg_payments p JOIN orders_day o ON p.order_id = o.order_id GROUP BY o.day)"""

MART_FX_EXPOSURE_SQL = STAGING_CTES + """
SELECT currency, kind, count(*) AS payment_count, CAST(sum(amount_eur) AS DECIMAL(18,2)) AS amount_eur
FROM stg_payments GROUP BY currency, kind"""

SHIPPING_LEAD_TIME_BY_ORDER_SQL = STAGING_CTES + f"""
SELECT o.order_id, o.customer_id, o.placed_at, s.shipped_at, s.shipped_at IS NOT NULL AS is_shipped,
       CAST(CAST({_half_even("CAST(date_diff('minute', o.placed_at, s.shipped_at) AS HUGEINT) * 100", "60")}
            AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS lead_time_hours
FROM stg_orders o LEFT JOIN stg_shipments s ON o.order_id = s.order_id"""

MART_SHIPPING_LEAD_TIMES_SQL = STAGING_CTES + f"""
SELECT segment, count(DISTINCT order_id) AS order_count, count(*) FILTER (WHERE is_shipped) AS shipped_count,
       CASE WHEN count(*) FILTER (WHERE is_shipped) = 0 THEN CAST(0 AS DECIMAL(18,2))
            ELSE CAST(CAST({_half_up("CAST(sum(lead) FILTER (WHERE is_shipped) * 100 AS HUGEINT)",
                                     "count(*) FILTER (WHERE is_shipped)")} AS DECIMAL(20,0)) * 0.01
                      AS DECIMAL(18,2)) END AS avg_hours_to_ship
FROM (
  SELECT o.order_id, coalesce(c.segment, 'UNKNOWN') AS segment, s.shipped_at IS NOT NULL AS is_shipped,
         CAST(CAST({_half_even("CAST(date_diff('minute', o.placed_at, s.shipped_at) AS HUGEINT) * 100", "60")}
              AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS lead
  FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
  LEFT JOIN stg_shipments s ON o.order_id = s.order_id)
GROUP BY segment"""

ORDERS_ENRICHED_SQL = STAGING_CTES + """
SELECT o.order_id, o.customer_id, c.segment, c.region, o.placed_at, o.total_eur, o.status, o.promo_id
FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id"""

ORDERS_BY_SEGMENT_SQL = STAGING_CTES + """
SELECT coalesce(c.segment, 'UNKNOWN') AS segment, o.order_id, o.total_eur
FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id"""

CUSTOMER_SPEND_BY_SEGMENT_REGION_SQL = STAGING_CTES + """
SELECT segment, region, count(DISTINCT customer_id) AS customer_count,
       CAST(sum(spend) AS DECIMAL(18,2)) AS segment_spend_eur
FROM (SELECT c.customer_id, c.segment, c.region, coalesce(sum(o.total_eur), 0) AS spend
      FROM stg_customers c LEFT JOIN stg_orders o ON o.customer_id = c.customer_id
      WHERE c.customer_id <> 0 GROUP BY c.customer_id, c.segment, c.region)
GROUP BY segment, region"""

GUEST_ORDER_CLASSIFICATION_SQL = STAGING_CTES + """
SELECT o.order_id, o.customer_id, o.customer_id = 0 AS is_unmatched_guest,
       o.customer_id > 0 AND NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_id = o.customer_id)
         AS is_guest_attributed,
       o.total_eur
FROM stg_orders o"""

ORDER_LIFECYCLE_SUMMARY_SQL = STAGING_CTES + """
SELECT order_id, state, changed_at FROM (
  SELECT e.order_id, e.state, e.committed_at AT TIME ZONE 'Europe/Berlin' AS changed_at,
         row_number() OVER (PARTITION BY e.order_id
                            ORDER BY e.committed_at AT TIME ZONE 'Europe/Berlin' DESC, e.event_id DESC) AS rn
  FROM life_vis e) WHERE rn = 1"""

LINE_NET_BY_DAY_SQL = STAGING_CTES + """
SELECT o.day, CAST(sum(l.net_eur) AS DECIMAL(18,2)) AS net_revenue_eur, count(DISTINCT o.order_id) AS order_count
FROM stg_order_lines l JOIN orders_day o ON l.order_id = o.order_id GROUP BY o.day"""

ORDER_LINE_SKU_SUMMARY_SQL = STAGING_CTES + """
SELECT l.order_id, l.sku, sum(l.quantity) AS sku_quantity, CAST(sum(l.net_eur) AS DECIMAL(18,2)) AS sku_net_eur
FROM stg_order_lines l JOIN stg_orders o ON l.order_id = o.order_id GROUP BY l.order_id, l.sku"""

ORDER_LINE_DISCOUNTS_SQL = STAGING_CTES + f"""
SELECT order_line_id, order_id, sku, quantity, unit_price_minor, discount_minor,
       CASE WHEN CAST(unit_price_minor AS HUGEINT) * quantity = 0 THEN CAST(0 AS DECIMAL(18,4))
            ELSE CAST(CAST(sign(CAST(unit_price_minor AS HUGEINT) * quantity)
                           * {_half_even("CAST(discount_minor AS HUGEINT) * 10000", "abs(CAST(unit_price_minor AS HUGEINT) * quantity)")}
                           AS DECIMAL(20,0)) * 0.0001 AS DECIMAL(18,4)) END AS discount_rate
FROM stg_order_lines"""

PRODUCT_CATEGORY_SUMMARY_SQL = STAGING_CTES + """
SELECT p.category, sum(l.quantity) AS category_units, CAST(sum(l.net_eur) AS DECIMAL(18,2)) AS category_revenue_eur
FROM stg_order_lines l JOIN products p ON l.sku = p.sku GROUP BY p.category"""

PRODUCT_DAILY_SALES_SQL = STAGING_CTES + """
SELECT o.day, l.sku, p.category, sum(l.quantity) AS daily_units, CAST(sum(l.net_eur) AS DECIMAL(18,2)) AS daily_revenue_eur
FROM stg_order_lines l JOIN orders_day o ON l.order_id = o.order_id LEFT JOIN products p ON l.sku = p.sku
GROUP BY o.day, l.sku, p.category"""

ORDER_PAYMENT_FLOWS_SQL = STAGING_CTES + """
SELECT p.payment_id, p.order_id, o.day, p.currency, p.kind, p.amount_eur
FROM stg_payments p JOIN orders_day o ON p.order_id = o.order_id"""

FX_EXPOSURE_BY_DAY_SQL = STAGING_CTES + """
SELECT o.day, p.currency, p.kind, CAST(sum(p.amount_eur) AS DECIMAL(18,2)) AS exposure_eur
FROM stg_payments p JOIN orders_day o ON p.order_id = o.order_id GROUP BY o.day, p.currency, p.kind"""

CURRENCY_DAILY_EXPOSURE_SQL = STAGING_CTES + """
SELECT o.day, p.currency, CAST(sum(p.amount_eur) AS DECIMAL(18,2)) AS total_exposure_eur
FROM stg_payments p JOIN orders_day o ON p.order_id = o.order_id GROUP BY o.day, p.currency"""

ORDER_SETTLEMENT_TIMING_SQL = STAGING_CTES + """
SELECT o.order_id, o.placed_at, min(o.day) AS first_capture_day, CAST(max(p.amount_eur) AS DECIMAL(18,2)) AS max_capture_amount
FROM stg_payments p JOIN orders_day o ON p.order_id = o.order_id
WHERE p.kind = 'capture' GROUP BY o.order_id, o.placed_at"""

COHORT_RETENTION_BY_MONTH_SQL = STAGING_CTES + """
SELECT f.cohort_month,
       CAST(date_diff('month', f.cohort_month, CAST(date_trunc('month', o.placed_at) AS DATE)) AS INTEGER) AS months_since,
       count(DISTINCT o.customer_id) AS active_customers, count(DISTINCT o.order_id) AS order_count,
       CAST(sum(o.total_eur) AS DECIMAL(18,2)) AS spend_eur
FROM stg_orders o JOIN (
  SELECT customer_id, CAST(date_trunc('month', placed_at) AS DATE) AS cohort_month FROM (
    SELECT customer_id, placed_at, row_number() OVER (PARTITION BY customer_id ORDER BY placed_at, order_id) AS rn
    FROM stg_orders WHERE customer_id <> 0) WHERE rn = 1) f ON o.customer_id = f.customer_id
GROUP BY 1, 2"""

STG_ORDER_LIFECYCLE_SQL = STAGING_CTES + """
SELECT event_id, order_id, state, committed_at AT TIME ZONE 'Europe/Berlin' AS changed_at FROM life_vis"""

ORDER_MILESTONES_SQL = STAGING_CTES + """
SELECT o.order_id, p.fc AT TIME ZONE 'UTC' AS first_capture_at, l.ff AT TIME ZONE 'UTC' AS first_fulfilled_at,
       (SELECT min(e.committed_at) FROM life_vis e WHERE e.order_id = o.order_id AND e.state = 'cancelled')
         AT TIME ZONE 'UTC' AS first_cancelled_at
FROM vis_orders o LEFT JOIN pay_agg p ON o.order_id = p.order_id LEFT JOIN life_agg l ON o.order_id = l.order_id"""

FX_RATE_CALENDAR_SQL = STAGING_CTES + """
, days AS (SELECT CAST(d AS DATE) AS fx_date
           FROM range((SELECT min(rate_date) FROM fx_daily), (SELECT max(rate_date) FROM fx_daily) + INTERVAL 1 DAY,
                      INTERVAL 1 DAY) t(d)),
grid AS (SELECT c.code AS currency, d.fx_date FROM currencies c CROSS JOIN days d)
SELECT g.currency, g.fx_date,
       CASE WHEN g.currency = 'EUR' THEN NULL ELSE f.rate_date END AS rate_date,
       CASE WHEN g.currency = 'EUR' THEN CAST(1 AS DECIMAL(12,6)) ELSE f.rate_to_eur END AS rate_to_eur
FROM grid g ASOF LEFT JOIN fx f ON g.currency = f.currency AND g.fx_date >= f.rate_date"""

OP_CUSTOMERS_SQL = STAGING_CTES + """
SELECT customer_id AS id, email, segment, region, deleted_at AT TIME ZONE 'Europe/Berlin' AS deleted_at,
       CAST(NULL AS VARCHAR) AS last_login_ip FROM acct"""

OP_ORDERS_SQL = STAGING_CTES + """
SELECT o.order_id AS id, o.raw_customer_id AS customer_id, o.guest_email, CAST(NULL AS VARCHAR) AS channel,
       o.committed_at AT TIME ZONE 'Europe/Berlin' AS placed_at, o.total_eur, o.status, w.promo_code AS promo_id
FROM order_core o LEFT JOIN promo_win w ON o.order_id = w.order_id"""

OP_SHIPMENTS_SQL = STAGING_CTES + """
SELECT s.shipment_id AS id, s.order_id, s.shipped_at AT TIME ZONE 'Europe/Berlin' AS shipped_at,
       CASE WHEN s.cancelled_at < meta.t THEN s.cancelled_at AT TIME ZONE 'Europe/Berlin' END AS cancelled_at
FROM shipments s, meta WHERE s.committed_at < meta.t"""

EXTRACT_CUSTOMERS_SQL = STAGING_CTES + """
SELECT customer_id AS id, email, segment, region, last_login_ip FROM stg_customers"""

EXTRACT_ORDERS_SQL = STAGING_CTES + """
SELECT order_id AS id, customer_id, channel, placed_at, total_eur, status, promo_id FROM stg_orders"""

EXTRACT_SHIPMENTS_SQL = STAGING_CTES + "SELECT * FROM stg_shipments"

AUDIT_MULTI_REFUND_SQL = """
SELECT order_id, count(*) AS refund_count FROM payment_events
WHERE kind = 'refund' AND currency <> 'EUR' GROUP BY order_id HAVING count(*) >= 2"""

AUDIT_VERSION_AT_CUTOFF_SQL = """
SELECT v.customer_id, v.email, v.segment, v.region FROM customer_versions v, extract_meta m
WHERE v.valid_from = m.as_of_utc"""

AUDIT_RESTORE_AT_CUTOFF_SQL = """
SELECT e.customer_id FROM customer_status_events e, extract_meta m
WHERE e.event_type = 'restored' AND e.committed_at = m.as_of_utc"""

AUDIT_DELETED_GROUP_ROOT_SQL = STAGING_CTES + """
SELECT lower(email) AS email_key, min(customer_id) AS lowest_id FROM acct GROUP BY 1
HAVING count(*) FILTER (WHERE deleted_at IS NULL) > 0
   AND min(customer_id) IN (SELECT customer_id FROM acct WHERE deleted_at IS NOT NULL)"""

AUDIT_GUEST_EMAIL_CASE_SQL = """
SELECT o.order_id, v.customer_id, o.guest_email, v.email FROM shop_orders o
JOIN customer_versions v ON lower(o.guest_email) = lower(v.email)
WHERE o.customer_id IS NULL AND o.guest_email <> v.email"""

AUDIT_HOLIDAY_PAYMENT_SQL = """
SELECT payment_id, CAST(committed_at AT TIME ZONE 'Europe/Berlin' AS DATE) AS local_date FROM payment_events
WHERE currency <> 'EUR' AND CAST(committed_at AT TIME ZONE 'Europe/Berlin' AS DATE) IN
  (DATE '2025-04-18', DATE '2025-04-21', DATE '2025-05-01', DATE '2025-12-25', DATE '2025-12-26', DATE '2026-01-01')"""

AUDIT_BEFORE_FIXING_SQL = """
SELECT payment_id FROM payment_events
WHERE currency <> 'EUR' AND hour(committed_at AT TIME ZONE 'Europe/Berlin') < 16"""

AUDIT_DELETED_ACCOUNT_CANCELLED_SQL = STAGING_CTES + """
SELECT o.order_id, o.raw_customer_id AS customer_id FROM order_core o
JOIN acct a ON o.raw_customer_id = a.customer_id
WHERE o.status = 'cancelled' AND a.deleted_at IS NOT NULL"""

AUDIT_TAIL_PROMO_REMOVAL_SQL = """
SELECT a.order_id, a.seq, a.promo_code FROM order_promo_applications a, extract_meta m
WHERE a.removed_at >= m.as_of_utc"""

AUDIT_TAIL_SHIPMENT_CANCEL_SQL = """
SELECT s.shipment_id, s.order_id FROM shipments s, extract_meta m WHERE s.cancelled_at >= m.as_of_utc"""

AUDIT_LINE_STRADDLES_FIXING_SQL = """
SELECT l.order_line_id, l.order_id FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
WHERE hour(o.committed_at AT TIME ZONE 'Europe/Berlin') < 16
  AND hour(l.committed_at AT TIME ZONE 'Europe/Berlin') >= 16"""

AUDIT_CAPTURE_ON_CANCELLED_SQL = STAGING_CTES + """
SELECT o.order_id, p.payment_id FROM order_core o
JOIN acct a ON o.raw_customer_id = a.customer_id
JOIN stg_payments p ON p.order_id = o.order_id
WHERE o.status = 'cancelled' AND a.deleted_at IS NOT NULL AND p.kind = 'capture'"""

AUDIT_REFUND_FX_DRIFT_SQL = STAGING_CTES + """
SELECT o.order_id, x.captured_minor, x.refunded_minor FROM order_core o JOIN (
  SELECT order_id, CAST(coalesce(sum(amount_minor) FILTER (WHERE kind = 'capture'), 0) AS BIGINT) AS captured_minor,
         CAST(coalesce(sum(amount_minor) FILTER (WHERE kind = 'refund'), 0) AS BIGINT) AS refunded_minor
  FROM stg_payments WHERE currency <> 'EUR' GROUP BY order_id) x ON o.order_id = x.order_id
WHERE o.status = 'partially_refunded' AND x.refunded_minor >= x.captured_minor AND x.captured_minor > 0"""

AUDIT_DELETION_ISOLATION_SQL = STAGING_CTES + """
SELECT o.order_id, b.customer_id AS active_customer_id FROM order_core o
JOIN acct c ON o.raw_customer_id = c.customer_id
JOIN acct b ON lower(b.email) = lower(c.email)
WHERE o.status = 'cancelled' AND c.deleted_at IS NOT NULL AND b.deleted_at IS NULL"""

AUDIT_GUEST_MATCHES_DELETED_SQL = STAGING_CTES + """
SELECT o.order_id FROM order_core o WHERE o.raw_customer_id IS NULL
  AND EXISTS (SELECT 1 FROM acct a WHERE a.deleted_at IS NOT NULL AND lower(a.email) = lower(o.guest_email))"""

AUDIT_SHADOWED_PROMO_SQL = """
SELECT a.order_id, a.promo_code FROM order_promo_applications a, extract_meta m
WHERE a.seq = 1 AND a.removed_at >= m.as_of_utc
  AND EXISTS (SELECT 1 FROM order_promo_applications b WHERE b.order_id = a.order_id AND b.seq = 2
              AND b.removed_at IS NULL)"""

AUDIT_TAIL_FULFILMENT_SQL = STAGING_CTES + """
SELECT o.order_id FROM order_core o WHERE o.status = 'cancelled' AND EXISTS (
  SELECT 1 FROM order_lifecycle_events e WHERE e.order_id = o.order_id AND e.state = 'fulfilled'
    AND e.committed_at >= (SELECT t FROM meta))"""

AUDIT_NEGATIVE_LINE_SQL = STAGING_CTES + """
SELECT order_line_id, net_eur FROM stg_order_lines WHERE net_eur < 0"""

AUDIT_PROMO_BELOW_THRESHOLD_SQL = STAGING_CTES + """
SELECT o.order_id, a.seq, a.promo_code FROM order_core o
LEFT JOIN promo_win w ON o.order_id = w.order_id
JOIN order_promo_applications a ON a.order_id = o.order_id
WHERE o.total_eur < 40.00 AND w.order_id IS NULL AND starts_with(a.promo_code, 'PROMO-SAVE')"""

AUDIT_FULFILLED_YET_CANCELLED_SQL = STAGING_CTES + """
SELECT o.order_id, e.event_id FROM order_core o JOIN life_vis e ON e.order_id = o.order_id
WHERE o.status = 'cancelled' AND e.state = 'fulfilled'"""

AUDIT_REFUND_OVER_CANCEL_SQL = STAGING_CTES + """
SELECT o.order_id, e.event_id FROM order_core o JOIN life_vis e ON e.order_id = o.order_id
WHERE o.status = 'partially_refunded' AND e.state = 'cancelled'"""

AUDIT_PROMO_SEQ_TIE_SQL = """
SELECT a.order_id, a.seq, count(*) AS application_count FROM order_promo_applications a, extract_meta m
WHERE a.applied_at < m.as_of_utc AND (a.removed_at IS NULL OR a.removed_at >= m.as_of_utc)
GROUP BY a.order_id, a.seq HAVING count(*) >= 2"""

LATE_ARRIVING_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows_total, count(*) FILTER (WHERE x.{c} >= m.as_of_utc) AS rows_late,
       min(x.{c}) FILTER (WHERE x.{c} >= m.as_of_utc) AT TIME ZONE 'UTC' AS first_late_at,
       max(x.{c}) FILTER (WHERE x.{c} >= m.as_of_utc) AT TIME ZONE 'UTC' AS last_late_at
FROM {t} x, extract_meta m"""
    for t, c in (("customer_versions", "valid_from"), ("customer_status_events", "committed_at"),
                 ("shop_orders", "committed_at"), ("order_lines", "committed_at"),
                 ("payment_events", "committed_at"), ("order_lifecycle_events", "committed_at"),
                 ("order_promo_applications", "applied_at"), ("shipments", "committed_at")))

# Query name -> cross-check SQL.
CROSSCHECK_SQL: dict[str, str] = {
    "stg_customers": STG_CUSTOMERS_SQL,
    "stg_orders": STG_ORDERS_SQL,
    "stg_order_lines": STG_ORDER_LINES_SQL,
    "stg_payments": STG_PAYMENTS_SQL,
    "stg_shipments": STG_SHIPMENTS_SQL,
    "stg_promo_applications": STG_PROMO_APPLICATIONS_SQL,
    "account_merge_map": ACCOUNT_MERGE_MAP_SQL,
    "order_attribution": ORDER_ATTRIBUTION_SQL,
    "winning_promo": WINNING_PROMO_SQL,
    "deletion_cascade": DELETION_CASCADE_SQL,
    "order_status": ORDER_STATUS_SQL,
    "mart_daily_revenue": MART_DAILY_REVENUE_SQL,
    "mart_revenue_by_day_currency": MART_REVENUE_BY_DAY_CURRENCY_SQL,
    "mart_revenue_by_region": MART_REVENUE_BY_REGION_SQL,
    "mart_customer_segment_revenue": MART_CUSTOMER_SEGMENT_REVENUE_SQL,
    "mart_customer_lifetime_value": MART_CUSTOMER_LIFETIME_VALUE_SQL,
    "mart_customer_cohorts": MART_CUSTOMER_COHORTS_SQL,
    "mart_first_order_analysis": MART_FIRST_ORDER_ANALYSIS_SQL,
    "mart_guest_conversion": MART_GUEST_CONVERSION_SQL,
    "mart_duplicate_customers": MART_DUPLICATE_CUSTOMERS_SQL,
    "mart_order_status_distribution": MART_ORDER_STATUS_DISTRIBUTION_SQL,
    "mart_product_performance": MART_PRODUCT_PERFORMANCE_SQL,
    "mart_promo_performance": MART_PROMO_PERFORMANCE_SQL,
    "mart_refund_rate": MART_REFUND_RATE_SQL,
    "mart_fx_exposure": MART_FX_EXPOSURE_SQL,
    "mart_shipping_lead_times": MART_SHIPPING_LEAD_TIMES_SQL,
    "shipping_lead_time_by_order": SHIPPING_LEAD_TIME_BY_ORDER_SQL,
    "orders_enriched": ORDERS_ENRICHED_SQL,
    "orders_by_segment": ORDERS_BY_SEGMENT_SQL,
    "customer_spend_by_segment_region": CUSTOMER_SPEND_BY_SEGMENT_REGION_SQL,
    "guest_order_classification": GUEST_ORDER_CLASSIFICATION_SQL,
    "order_lifecycle_summary": ORDER_LIFECYCLE_SUMMARY_SQL,
    "line_net_by_day": LINE_NET_BY_DAY_SQL,
    "order_line_sku_summary": ORDER_LINE_SKU_SUMMARY_SQL,
    "order_line_discounts": ORDER_LINE_DISCOUNTS_SQL,
    "product_category_summary": PRODUCT_CATEGORY_SUMMARY_SQL,
    "product_daily_sales": PRODUCT_DAILY_SALES_SQL,
    "order_payment_flows": ORDER_PAYMENT_FLOWS_SQL,
    "fx_exposure_by_day": FX_EXPOSURE_BY_DAY_SQL,
    "currency_daily_exposure": CURRENCY_DAILY_EXPOSURE_SQL,
    "order_settlement_timing": ORDER_SETTLEMENT_TIMING_SQL,
    "cohort_retention_by_month": COHORT_RETENTION_BY_MONTH_SQL,
    "stg_order_lifecycle": STG_ORDER_LIFECYCLE_SQL,
    "order_milestones": ORDER_MILESTONES_SQL,
    "fx_rate_calendar": FX_RATE_CALENDAR_SQL,
    "op_customers": OP_CUSTOMERS_SQL,
    "op_orders": OP_ORDERS_SQL,
    "op_shipments": OP_SHIPMENTS_SQL,
    "extract_customers": EXTRACT_CUSTOMERS_SQL,
    "extract_orders": EXTRACT_ORDERS_SQL,
    "extract_shipments": EXTRACT_SHIPMENTS_SQL,
    "audit_multi_refund": AUDIT_MULTI_REFUND_SQL,
    "audit_version_at_cutoff": AUDIT_VERSION_AT_CUTOFF_SQL,
    "audit_restore_at_cutoff": AUDIT_RESTORE_AT_CUTOFF_SQL,
    "audit_deleted_group_root": AUDIT_DELETED_GROUP_ROOT_SQL,
    "audit_guest_email_case": AUDIT_GUEST_EMAIL_CASE_SQL,
    "audit_holiday_payment": AUDIT_HOLIDAY_PAYMENT_SQL,
    "audit_before_fixing": AUDIT_BEFORE_FIXING_SQL,
    "audit_deleted_account_cancelled": AUDIT_DELETED_ACCOUNT_CANCELLED_SQL,
    "audit_tail_promo_removal": AUDIT_TAIL_PROMO_REMOVAL_SQL,
    "audit_tail_shipment_cancel": AUDIT_TAIL_SHIPMENT_CANCEL_SQL,
    "audit_line_straddles_fixing": AUDIT_LINE_STRADDLES_FIXING_SQL,
    "audit_capture_on_cancelled": AUDIT_CAPTURE_ON_CANCELLED_SQL,
    "audit_refund_fx_drift": AUDIT_REFUND_FX_DRIFT_SQL,
    "audit_deletion_isolation": AUDIT_DELETION_ISOLATION_SQL,
    "audit_guest_matches_deleted": AUDIT_GUEST_MATCHES_DELETED_SQL,
    "audit_shadowed_promo": AUDIT_SHADOWED_PROMO_SQL,
    "audit_tail_fulfilment": AUDIT_TAIL_FULFILMENT_SQL,
    "audit_negative_line": AUDIT_NEGATIVE_LINE_SQL,
    "audit_promo_below_threshold": AUDIT_PROMO_BELOW_THRESHOLD_SQL,
    "audit_fulfilled_yet_cancelled": AUDIT_FULFILLED_YET_CANCELLED_SQL,
    "audit_refund_over_cancel": AUDIT_REFUND_OVER_CANCEL_SQL,
    "audit_promo_seq_tie": AUDIT_PROMO_SEQ_TIE_SQL,
    "late_arriving_rows": LATE_ARRIVING_ROWS_SQL,
}
