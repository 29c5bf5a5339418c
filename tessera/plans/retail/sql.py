"""Reference SQL for the retail queries, written for DuckDB.

Each constant states, in plain SQL over the landed table ``invoice_lines``,
what the Spark job of the same name returns.  The test suite runs both and
compares them; nothing in the jobs executes this SQL.
"""

from __future__ import annotations

# Unicode White_Space characters, as a regular-expression class.
_WS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _clean(col: str) -> str:
    return f"nullif(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g'), '')"


#: Normalised lines, populations and the first and last sales month.
LINES_CTE = f"""
lines AS (
  SELECT source_file, source_sheet, source_row_number,
         {_clean('invoice')} AS invoice,
         {_clean('stock_code')} AS stock_code,
         {_clean('description')} AS description,
         quantity, invoice_date, price,
         CAST(customer_id AS VARCHAR) AS customer_id,
         {_clean('country')} AS country
  FROM invoice_lines),
flagged AS (
  SELECT *,
         coalesce(starts_with(upper(invoice), 'C'), false) AS is_cancelled,
         coalesce(quantity < 0, false) AS is_negative_quantity,
         quantity * price AS amount,
         CAST(quantity * price AS DOUBLE) AS revenue,
         source_sheet || '|' || invoice AS order_key,
         CAST(date_trunc('month', invoice_date) AS DATE) AS month,
         CASE source_sheet WHEN 'Year 2020-2021' THEN 0 WHEN 'Year 2021-2022' THEN 1 ELSE 2 END AS sheet_pos
  FROM lines),
norm AS (SELECT *, is_cancelled OR is_negative_quantity AS is_flagged FROM flagged),
sales AS (
  SELECT * FROM norm
  WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND price > 0 AND NOT is_flagged),
cust AS (SELECT * FROM sales WHERE customer_id IS NOT NULL),
bounds AS (SELECT min(month) AS first_month, max(month) AS last_month FROM sales)
"""

NORMALIZE_TRANSACTIONS_SQL = f"""
WITH {LINES_CTE}
SELECT source_file, source_sheet, source_row_number, invoice, stock_code, description, country,
       customer_id, is_cancelled, is_negative_quantity, is_flagged, revenue, order_key
FROM norm
"""

PURPOSE_SPLITS_SQL = f"""
WITH {LINES_CTE}
SELECT source_file, source_sheet, source_row_number,
       (invoice IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
        AND coalesce(quantity > 0, false) AND coalesce(price > 0, false) AND NOT is_flagged) AS is_sale,
       (invoice IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
        AND coalesce(quantity > 0, false) AND coalesce(price > 0, false) AND NOT is_flagged
        AND customer_id IS NOT NULL) AS is_customer_sale,
       is_flagged AS is_return,
       month,
       coalesce(month = b.first_month OR month = b.last_month, false) AS is_partial_month
FROM norm CROSS JOIN bounds b
"""

DROP_DUPLICATE_EXTRAS_SQL = f"""
WITH {LINES_CTE},
ranked AS (
  SELECT source_file, source_sheet, source_row_number,
         row_number() OVER (PARTITION BY invoice, stock_code, description, quantity, invoice_date,
                                         price, customer_id, country
                            ORDER BY source_file, sheet_pos, source_sheet, source_row_number) AS rn,
         count(*) OVER (PARTITION BY invoice, stock_code, description, quantity, invoice_date,
                                     price, customer_id, country) AS group_rows
  FROM norm)
SELECT source_file, source_sheet, source_row_number, group_rows FROM ranked WHERE rn = 1
"""

FLAG_MISMATCHES_SQL = f"""
WITH {LINES_CTE}
SELECT source_file, source_sheet, source_row_number, invoice, quantity, is_cancelled, is_negative_quantity
FROM norm WHERE is_cancelled <> is_negative_quantity
"""

_PROFILE_COLUMNS = [
    ("invoice", "string"),
    ("stock_code", "string"),
    ("description", "string"),
    ("quantity", "int"),
    ("invoice_date", "timestamp_ntz"),
    ("price", "decimal(12,4)"),
    ("customer_id", "bigint"),
    ("country", "string"),
    ("source_file", "string"),
    ("source_sheet", "string"),
    ("source_row_number", "int"),
    ("loaded_at", "timestamp"),
]

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows,
       count(*) - count({c}) AS null_count,
       round(100.0 * (count(*) - count({c})) / count(*), 4) AS null_pct,
       count(DISTINCT {c}) AS distinct_count
FROM invoice_lines"""
    for c, t in _PROFILE_COLUMNS
)

TIME_COVERAGE_SQL = """
WITH t AS (SELECT count(*) AS total_rows, count(DISTINCT country) AS countries FROM invoice_lines)
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, count(*) AS rows,
       min(invoice_date) AS first_ts, max(invoice_date) AS last_ts,
       any_value(t.total_rows) AS total_rows, 12 AS total_columns, any_value(t.countries) AS countries
FROM invoice_lines CROSS JOIN t
GROUP BY 1
"""

KEY_PRESENCE_SQL = """
WITH a AS (SELECT count(*) AS n FROM invoice_lines)
SELECT true AS has_customer, count(customer_id) AS rows, 100.0 * count(customer_id) / any_value(a.n) AS pct,
       count(DISTINCT customer_id) AS distinct_customers
FROM invoice_lines CROSS JOIN a
UNION ALL
SELECT false, count(*) - count(customer_id), 100.0 * (count(*) - count(customer_id)) / any_value(a.n), 0
FROM invoice_lines CROSS JOIN a
"""

SIGN_PROFILE_SQL = """
WITH m AS (
  SELECT 'quantity' AS measure, CAST(quantity AS DOUBLE) AS v FROM invoice_lines
  UNION ALL SELECT 'price', CAST(price AS DOUBLE) FROM invoice_lines),
s AS (SELECT * FROM (VALUES ('negative'), ('zero'), ('positive'), ('null')) t(sign)),
ms AS (SELECT DISTINCT measure FROM (VALUES ('quantity'), ('price')) t(measure)),
tagged AS (
  SELECT measure, CASE WHEN v IS NULL THEN 'null' WHEN v < 0 THEN 'negative' WHEN v = 0 THEN 'zero'
                       ELSE 'positive' END AS sign
  FROM m),
c AS (SELECT measure, sign, count(*) AS rows FROM tagged GROUP BY ALL),
total AS (SELECT count(*) AS n FROM invoice_lines)
SELECT ms.measure, s.sign, coalesce(c.rows, 0) AS rows, 100.0 * coalesce(c.rows, 0) / total.n AS pct
FROM ms CROSS JOIN s CROSS JOIN total
LEFT JOIN c ON c.measure = ms.measure AND c.sign = s.sign
"""

FLAG_CROSSTAB_SQL = """
SELECT starts_with(invoice, 'C') AS cancel_prefix, quantity < 0 AS negative, count(*) AS rows
FROM invoice_lines GROUP BY ALL
"""

DUPLICATE_PROFILE_SQL = """
WITH f AS (
  SELECT count(*) AS n FROM invoice_lines
  GROUP BY invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
  HAVING count(*) > 1),
c AS (
  SELECT count(*) AS n FROM invoice_lines
  GROUP BY invoice, stock_code, quantity, invoice_date, price, customer_id
  HAVING count(*) > 1)
SELECT 'full' AS key_name, count(*) AS duplicate_groups, coalesce(sum(n), 0) AS affected_rows,
       coalesce(sum(n), 0) - count(*) AS extra_rows FROM f
UNION ALL
SELECT 'core', count(*), coalesce(sum(n), 0), coalesce(sum(n), 0) - count(*) FROM c
"""

AMOUNT_RECONCILIATION_SQL = """
SELECT CAST(coalesce(sum(quantity * price), 0) AS DOUBLE) AS net_amount,
       CAST(coalesce(sum(quantity * price) FILTER (WHERE quantity > 0), 0) AS DOUBLE) AS positive_qty_amount,
       CAST(coalesce(sum(quantity * price) FILTER (WHERE quantity < 0), 0) AS DOUBLE) AS negative_qty_amount
FROM invoice_lines
"""

DISTRIBUTION_SUMMARY_SQL = f"""
WITH {LINES_CTE},
series AS (
  SELECT 'quantity' AS series, CAST(quantity AS DOUBLE) AS v FROM sales
  UNION ALL SELECT 'price', CAST(price AS DOUBLE) FROM sales
  UNION ALL SELECT 'revenue', revenue FROM sales
  UNION ALL SELECT 'customer_revenue', CAST(sum(amount) AS DOUBLE) FROM cust GROUP BY customer_id)
SELECT series, count(v) AS n, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, max(v) AS max,
       CASE WHEN series <> 'customer_revenue' THEN quantile_cont(v, 0.01) END AS p1,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       CASE WHEN series = 'customer_revenue' THEN quantile_cont(v, 0.9) END AS p90,
       CASE WHEN series = 'customer_revenue' THEN quantile_cont(v, 0.95) END AS p95,
       quantile_cont(v, 0.99) AS p99
FROM series GROUP BY series
"""

POPULATION_FUNNEL_SQL = f"""
WITH {LINES_CTE},
pops AS (
  SELECT 'raw' AS population, * FROM norm
  UNION ALL SELECT 'sales', * FROM sales
  UNION ALL SELECT 'customer', * FROM cust),
raw_n AS (SELECT count(*) AS n FROM norm),
d AS (
  SELECT population, count(*) AS groups FROM (
    SELECT DISTINCT population, invoice, stock_code, description, quantity, invoice_date, price,
                    customer_id, country FROM pops) GROUP BY population)
SELECT p.population, count(*) AS rows, count(*) - count(customer_id) AS missing_customer,
       count(*) - any_value(d.groups) AS duplicate_extras,
       100.0 * count(*) / any_value(raw_n.n) AS retained_pct
FROM pops p JOIN d USING (population) CROSS JOIN raw_n
GROUP BY p.population
"""

QUALITY_GATE_SQL = f"""
WITH {LINES_CTE},
s AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE NOT (quantity > 0 AND price > 0)) AS v_pos,
             count(*) FILTER (WHERE invoice_date IS NULL) AS v_dated,
             count(*) FILTER (WHERE is_cancelled OR is_negative_quantity) AS v_flag FROM sales),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE customer_id IS NULL) AS v_id FROM cust)
SELECT 'sales_positive' AS check_name, v_pos AS violations, v_pos = 0 AS passed FROM s
UNION ALL SELECT 'sales_dated', v_dated, v_dated = 0 FROM s
UNION ALL SELECT 'sales_unflagged', v_flag, v_flag = 0 FROM s
UNION ALL SELECT 'customer_identified', v_id, v_id = 0 FROM c
UNION ALL SELECT 'populations_nonempty', CASE WHEN s.n = 0 OR c.n = 0 THEN 1 ELSE 0 END,
                 NOT (s.n = 0 OR c.n = 0) FROM s CROSS JOIN c
"""

_MONTHLY_CTE = """
monthly AS (
  SELECT month, year(month) AS year, month(month) AS calendar_month,
         CAST(sum(amount) AS DOUBLE) AS revenue, count(DISTINCT order_key) AS orders,
         sum(quantity) AS units, count(DISTINCT customer_id) AS customers
  FROM sales GROUP BY month),
monthly_flagged AS (
  SELECT m.*, m.revenue / m.orders AS aov,
         coalesce(m.month = b.first_month OR m.month = b.last_month, false) AS is_partial
  FROM monthly m CROSS JOIN bounds b),
complete AS (SELECT * FROM monthly_flagged WHERE NOT is_partial)
"""

MONTHLY_SALES_SQL = f"""
WITH {LINES_CTE}, {_MONTHLY_CTE}
SELECT month, year, calendar_month, revenue, orders, units, customers, aov, is_partial
FROM monthly_flagged
"""

_INVOICE_ROLLUP_CTE = """
first_country AS (
  SELECT order_key, country FROM (
    SELECT order_key, country,
           row_number() OVER (PARTITION BY order_key
                              ORDER BY invoice_date, invoice, stock_code, source_file, sheet_pos,
                                       source_sheet, source_row_number) AS rn
    FROM sales WHERE country IS NOT NULL) WHERE rn = 1),
orders AS (
  SELECT order_key, CAST(sum(amount) AS DOUBLE) AS revenue, min(invoice_date) AS first_ts
  FROM sales GROUP BY order_key),
rollup AS (
  SELECT o.order_key, o.revenue, o.first_ts, f.country,
         CAST(date_trunc('month', o.first_ts) AS DATE) AS month,
         f.country = 'United Kingdom' AS is_home
  FROM orders o LEFT JOIN first_country f USING (order_key)),
rollup_flagged AS (
  SELECT r.*, coalesce(r.month = b.first_month OR r.month = b.last_month, false) AS is_partial
  FROM rollup r CROSS JOIN bounds b)
"""

INVOICE_ROLLUP_SQL = f"""
WITH {LINES_CTE}, {_INVOICE_ROLLUP_CTE}
SELECT order_key, revenue, first_ts, country, month, is_home, is_partial FROM rollup_flagged
"""

COUNTRY_SUMMARY_SQL = f"""
WITH {LINES_CTE},
c AS (
  SELECT country, sum(amount) AS amount, count(DISTINCT order_key) AS orders, sum(quantity) AS units
  FROM sales GROUP BY country)
SELECT country, CAST(amount AS DOUBLE) AS revenue, orders, units,
       CAST(amount AS DOUBLE) / sum(CAST(amount AS DOUBLE)) OVER () AS share,
       row_number() OVER (ORDER BY amount DESC, country ASC NULLS LAST) AS rank,
       CASE WHEN country IS DISTINCT FROM 'United Kingdom' THEN
         row_number() OVER (PARTITION BY country IS DISTINCT FROM 'United Kingdom'
                            ORDER BY amount DESC, country ASC NULLS LAST) END AS rank_ex_home
FROM c
"""

PRODUCT_SUMMARY_SQL = f"""
WITH {LINES_CTE},
p AS (
  SELECT stock_code, sum(amount) AS amount, sum(quantity) AS units, count(DISTINCT order_key) AS orders
  FROM sales GROUP BY stock_code),
d AS (
  SELECT stock_code, description FROM (
    SELECT stock_code, description,
           row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) AS rn
    FROM sales WHERE description IS NOT NULL GROUP BY stock_code, description) WHERE rn = 1)
SELECT p.stock_code, CAST(amount AS DOUBLE) AS revenue, units, orders,
       CAST(amount AS DOUBLE) / sum(CAST(amount AS DOUBLE)) OVER () AS share,
       d.description,
       coalesce(substring(d.description, 1, 38), '설명 없음') || ' [' || p.stock_code || ']' AS label,
       row_number() OVER (ORDER BY amount DESC, p.stock_code) AS rank
FROM p LEFT JOIN d USING (stock_code)
"""

YOY_PAIRS_SQL = f"""
WITH {LINES_CTE}, {_MONTHLY_CTE}
SELECT a.calendar_month, a.revenue AS earlier_revenue, b.revenue AS later_revenue,
       b.revenue - a.revenue AS diff,
       CASE WHEN a.revenue <> 0 THEN b.revenue / a.revenue END AS ratio
FROM complete a JOIN complete b ON a.calendar_month = b.calendar_month AND a.year = 2021 AND b.year = 2022
"""

REVENUE_BRIDGE_SQL = f"""
WITH {LINES_CTE}, {_MONTHLY_CTE},
s AS (
  SELECT *, year(month) = 2022 AS later FROM sales
  WHERE year(month) IN (2021, 2022) AND month(month) IN (
    SELECT a.calendar_month FROM complete a JOIN complete b USING (calendar_month) WHERE a.year = 2021 AND b.year = 2022)),
p AS (
  SELECT stock_code, sum(revenue) FILTER (WHERE NOT later) AS r1, sum(revenue) FILTER (WHERE later) AS r2,
         sum(quantity) FILTER (WHERE NOT later) AS u1, sum(quantity) FILTER (WHERE later) AS u2
  FROM s GROUP BY stock_code),
c AS (
  SELECT customer_id, sum(revenue) FILTER (WHERE NOT later) AS r1, sum(revenue) FILTER (WHERE later) AS r2
  FROM s GROUP BY customer_id),
v AS (
  SELECT 'product' AS view, unnest(['dropped', 'added', 'quantity', 'price']) AS component,
         unnest([sum(-r1) FILTER (WHERE r2 IS NULL), sum(r2) FILTER (WHERE r1 IS NULL),
                 sum((u2 - u1) * r1 / u1), sum((r2 / u2 - r1 / u1) * u2)]) AS value FROM p
  UNION ALL
  SELECT 'customer', unnest(['lost', 'won', 'kept', 'guest']),
         unnest([sum(-r1) FILTER (WHERE r2 IS NULL AND customer_id IS NOT NULL), sum(r2) FILTER (WHERE r1 IS NULL AND customer_id IS NOT NULL),
                 sum(r2 - r1) FILTER (WHERE customer_id IS NOT NULL),
                 sum(coalesce(r2, 0) - coalesce(r1, 0)) FILTER (WHERE customer_id IS NULL)]) FROM c)
SELECT view, component, coalesce(value, 0) AS value FROM v
"""

PEAK_MONTH_SQL = f"""
WITH {LINES_CTE}, {_MONTHLY_CTE}
SELECT year, month, revenue FROM (
  SELECT year, month, revenue, row_number() OVER (PARTITION BY year ORDER BY revenue DESC, month) AS rn
  FROM complete) WHERE rn = 1
UNION ALL
SELECT NULL, month, revenue FROM (
  SELECT month, revenue, row_number() OVER (ORDER BY revenue DESC, month) AS rn FROM complete) WHERE rn = 1
"""

RETAIL_KPIS_SQL = f"""
WITH {LINES_CTE}, {_MONTHLY_CTE},
a AS (SELECT CAST(sum(amount) AS DOUBLE) AS net_value,
             CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DOUBLE) AS neg FROM norm),
s AS (SELECT CAST(sum(amount) AS DOUBLE) AS gross, count(DISTINCT order_key) AS orders,
             CAST(coalesce(sum(amount) FILTER (WHERE country = 'United Kingdom'), 0) AS DOUBLE) AS home
      FROM sales),
pc AS (SELECT customer_id, sum(amount) AS amount, count(DISTINCT order_key) AS orders FROM cust GROUP BY 1),
c AS (SELECT count(*) AS customers, CAST(sum(amount) AS DOUBLE) AS crev,
             count(*) FILTER (WHERE orders >= 2) AS rep FROM pc),
pk AS (SELECT month, revenue FROM complete ORDER BY revenue DESC, month LIMIT 1)
SELECT 'gross_sales' AS kpi, gross AS value, NULL AS value_text, 'currency' AS unit FROM s
UNION ALL SELECT 'net_value', net_value, NULL, 'currency' FROM a
UNION ALL SELECT 'orders', orders, NULL, 'count' FROM s
UNION ALL SELECT 'aov', gross / orders, NULL, 'currency' FROM s
UNION ALL SELECT 'identified_customers', customers, NULL, 'count' FROM c
UNION ALL SELECT 'customer_revenue_share', crev / gross, NULL, 'ratio' FROM c, s
UNION ALL SELECT 'repeat_rate', rep / customers, NULL, 'ratio' FROM c
UNION ALL SELECT 'home_revenue_share', home / gross, NULL, 'ratio' FROM s
UNION ALL SELECT 'negative_ratio', -neg / gross, NULL, 'ratio' FROM a, s
UNION ALL SELECT 'peak_month', revenue, CAST(month AS VARCHAR), 'month' FROM pk
"""

RETURNS_OVERVIEW_SQL = f"""
WITH {LINES_CTE},
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_flagged) AS flagged,
             CAST(sum(amount) FILTER (WHERE quantity < 0) AS DOUBLE) AS neg,
             CAST(sum(amount) AS DOUBLE) AS net,
             count(*) FILTER (WHERE is_cancelled <> is_negative_quantity) AS mismatch FROM norm),
s AS (SELECT CAST(sum(amount) AS DOUBLE) AS gross FROM sales)
SELECT flagged AS flagged_rows, flagged / n AS flagged_rate, gross, neg AS negative_value, net AS net_value,
       -coalesce(neg, 0) / gross AS negative_to_gross, mismatch AS mismatch_rows
FROM a CROSS JOIN s
"""

_CANCELLATION_CTE = """
ord_country AS (
  SELECT order_key, country FROM (
    SELECT order_key, country,
           row_number() OVER (PARTITION BY order_key
                              ORDER BY source_file, sheet_pos, source_sheet, source_row_number) AS rn
    FROM norm WHERE invoice IS NOT NULL AND country IS NOT NULL) WHERE rn = 1),
ord AS (
  SELECT order_key, bool_or(is_cancelled) AS is_cancelled FROM norm WHERE invoice IS NOT NULL GROUP BY 1),
ord_tagged AS (
  SELECT o.order_key, c.country = 'United Kingdom' AS is_home, o.is_cancelled
  FROM ord o JOIN ord_country c USING (order_key))
"""

CANCELLATION_RATES_SQL = f"""
WITH {LINES_CTE}, {_CANCELLATION_CTE},
t AS (SELECT is_home, is_cancelled, count(*) AS orders FROM ord_tagged GROUP BY ALL)
SELECT is_home, is_cancelled, orders,
       sum(CASE WHEN is_cancelled THEN orders ELSE 0 END) OVER (PARTITION BY is_home)
       / sum(orders) OVER (PARTITION BY is_home) AS cancel_rate
FROM t
"""

_CUSTOMERS_CTE = """
cs AS (
  SELECT customer_id, count(DISTINCT order_key) AS orders, CAST(sum(amount) AS DOUBLE) AS revenue,
         sum(quantity) AS units, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase
  FROM cust GROUP BY customer_id)
"""

CUSTOMER_SUMMARY_SQL = f"""
WITH {LINES_CTE}, {_CUSTOMERS_CTE}
SELECT customer_id, orders, revenue, units, first_purchase, last_purchase,
       revenue / orders AS aov, orders >= 2 AS is_repeat
FROM cs
"""

QUINTILE_SCORE_SQL = f"""
WITH {LINES_CTE}, {_CUSTOMERS_CTE},
r AS (SELECT customer_id, revenue, row_number() OVER (ORDER BY revenue, customer_id) AS rank,
             count(*) OVER () AS n FROM cs)
SELECT customer_id, revenue, rank,
       CASE WHEN n = 1 THEN 3 ELSE greatest(1, ((rank - 1) * least(5, n) + n - 2) // (n - 1)) END AS score
FROM r
"""

_RFM_CTE = """
snap AS (SELECT max(invoice_date) + INTERVAL 1 DAY AS snapshot FROM cust),
base AS (
  SELECT customer_id,
         CAST(floor(epoch(snapshot - last_purchase) / 86400) AS INTEGER) AS recency_days,
         orders AS frequency, revenue AS monetary
  FROM cs CROSS JOIN snap),
ranks AS (
  SELECT *, count(*) OVER () AS n,
         row_number() OVER (ORDER BY recency_days, customer_id) AS rr,
         row_number() OVER (ORDER BY frequency, customer_id) AS fr,
         row_number() OVER (ORDER BY monetary, customer_id) AS mr
  FROM base),
scored AS (
  SELECT customer_id, recency_days, frequency, monetary,
         CASE WHEN n = 1 THEN 3 ELSE least(5, n) + 1 - greatest(1, ((rr - 1) * least(5, n) + n - 2) // (n - 1)) END AS r_score,
         CASE WHEN n = 1 THEN 3 ELSE greatest(1, ((fr - 1) * least(5, n) + n - 2) // (n - 1)) END AS f_score,
         CASE WHEN n = 1 THEN 3 ELSE greatest(1, ((mr - 1) * least(5, n) + n - 2) // (n - 1)) END AS m_score
  FROM ranks),
seg AS (
  SELECT *, CASE
    WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
    WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN 'Cannot Lose'
    WHEN r_score <= 2 AND f_score <= 2 AND m_score >= 4 THEN 'Hibernating High Value'
    WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
    WHEN r_score >= 4 AND f_score <= 2 THEN 'New / Recent'
    WHEN r_score >= 3 AND f_score >= 4 THEN 'Loyal'
    WHEN r_score >= 3 AND m_score >= 4 THEN 'Potential'
    WHEN r_score >= 3 THEN 'Need Attention'
    WHEN m_score >= 4 THEN 'Hibernating High Value'
    ELSE 'Hibernating' END AS segment
  FROM scored),
rfm AS (
  SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code,
         CASE segment WHEN 'Champions' THEN '유지' WHEN 'Loyal' THEN '유지'
                      WHEN 'Potential' THEN '육성' WHEN 'New / Recent' THEN '육성'
                      WHEN 'Need Attention' THEN '관찰' WHEN 'Hibernating' THEN '저우선'
                      ELSE '재활성화' END AS action
  FROM seg),
summary AS (
  SELECT segment, any_value(action) AS action, count(*) AS customers, sum(frequency) AS orders,
         sum(monetary) AS revenue, median(recency_days) AS median_recency,
         median(frequency) AS median_frequency, median(monetary) AS median_monetary
  FROM rfm GROUP BY segment),
summary_ranked AS (
  SELECT *, customers / sum(customers) OVER () AS customer_share, revenue / sum(revenue) OVER () AS revenue_share,
         row_number() OVER (ORDER BY CASE action WHEN '유지' THEN 0 WHEN '육성' THEN 1 WHEN '재활성화' THEN 2
                                                 WHEN '관찰' THEN 3 ELSE 4 END, revenue DESC, segment) AS order_rank
  FROM summary)
"""

RFM_SEGMENTS_SQL = f"""
WITH {LINES_CTE}, {_CUSTOMERS_CTE}, {_RFM_CTE}
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score, rfm_code, segment, action
FROM rfm
"""

SEGMENT_SUMMARY_SQL = f"""
WITH {LINES_CTE}, {_CUSTOMERS_CTE}, {_RFM_CTE}
SELECT segment, action, customers, orders, revenue, median_recency, median_frequency, median_monetary,
       customer_share, revenue_share, order_rank
FROM summary_ranked
"""

SEGMENT_PRIORITY_SQL = f"""
WITH {LINES_CTE}, {_CUSTOMERS_CTE}, {_RFM_CTE}
SELECT segment, action, customers, revenue, customer_share, revenue_share, order_rank
FROM summary_ranked WHERE action IN ('유지', '재활성화')
"""

ACTION_SUMMARY_SQL = f"""
WITH {LINES_CTE}, {_CUSTOMERS_CTE}, {_RFM_CTE}
SELECT action, count(*) AS customers, sum(monetary) AS revenue FROM rfm GROUP BY action
"""

_COHORT_CTE = """
cm AS (SELECT DISTINCT customer_id, month FROM cust),
first_m AS (SELECT customer_id, min(month) AS cohort FROM cm GROUP BY 1),
act AS (
  SELECT f.cohort, CAST(datediff('month', f.cohort, cm.month) AS INTEGER) AS period, cm.customer_id
  FROM cm JOIN first_m f USING (customer_id)),
counts AS (SELECT cohort, period, count(DISTINCT customer_id) AS active FROM act GROUP BY ALL),
retention AS (
  SELECT c.cohort, c.period, s.active AS cohort_size, c.active, c.active / s.active AS retention,
         coalesce(c.cohort = b.first_month OR c.cohort = b.last_month, false) AS is_partial_cohort
  FROM counts c JOIN counts s ON s.cohort = c.cohort AND s.period = 0 CROSS JOIN bounds b)
"""

COHORT_RETENTION_SQL = f"""
WITH {LINES_CTE}, {_COHORT_CTE}
SELECT cohort, period, cohort_size, active, retention, is_partial_cohort FROM retention
"""

COHORT_MATRIX_SQL = f"""
WITH {LINES_CTE}, {_COHORT_CTE},
done AS (SELECT * FROM retention WHERE NOT is_partial_cohort),
med AS (SELECT median(retention) AS median_p1 FROM done WHERE period = 1)
SELECT cohort,
       max(retention) FILTER (WHERE period = 0) AS p0, max(retention) FILTER (WHERE period = 1) AS p1,
       max(retention) FILTER (WHERE period = 2) AS p2, max(retention) FILTER (WHERE period = 3) AS p3,
       max(retention) FILTER (WHERE period = 4) AS p4, max(retention) FILTER (WHERE period = 5) AS p5,
       max(retention) FILTER (WHERE period = 6) AS p6, any_value(med.median_p1) AS median_p1
FROM done CROSS JOIN med GROUP BY cohort
"""

_CUSTOMER_VALUES_CTE = """
x AS (SELECT customer_id AS k, revenue AS v FROM cs),
xr AS (SELECT k, v, row_number() OVER (ORDER BY v, k) AS i, count(*) OVER () AS n,
              sum(v) OVER () AS t FROM x)
"""

GINI_SQL = f"""
WITH {LINES_CTE}, {_CUSTOMERS_CTE}, {_CUSTOMER_VALUES_CTE}
SELECT count(*) AS n, coalesce(sum(v), 0) AS total,
       CASE WHEN count(*) = 0 THEN NULL WHEN sum(v) = 0 THEN 0
            ELSE greatest(2 * sum(i * v) / (count(*) * sum(v)) - (count(*) + 1) / count(*), 0) END AS gini
FROM xr
"""

TOP_SHARE_SQL = f"""
WITH {LINES_CTE}, {_CUSTOMERS_CTE}, {_CUSTOMER_VALUES_CTE},
d AS (SELECT v, row_number() OVER (ORDER BY v DESC, k) AS j, n, t FROM xr)
SELECT count(*) AS n,
       CASE WHEN count(*) > 0 AND sum(v) <> 0 THEN
         sum(v) FILTER (WHERE j <= greatest(1, ceil(n * 0.1))) / sum(v) END AS top_fraction_share,
       CASE WHEN count(*) > 0 AND sum(v) <> 0 THEN sum(v) FILTER (WHERE j <= least(10, n)) / sum(v) END AS top_k_share
FROM d
"""

HERFINDAHL_SQL = f"""
WITH {LINES_CTE}, {_CUSTOMERS_CTE},
e AS (SELECT 'customer' AS entity, revenue AS v FROM cs
      UNION ALL SELECT 'product', CAST(sum(amount) AS DOUBLE) FROM sales GROUP BY stock_code)
SELECT entity, count(*) AS n, CASE WHEN sum(v) <> 0 THEN sum(v * v) / (sum(v) * sum(v)) END AS hhi
FROM e GROUP BY entity
"""

TRIM_TOP_FRACTION_SQL = f"""
WITH {LINES_CTE}, {_CUSTOMERS_CTE}, {_CUSTOMER_VALUES_CTE}
SELECT k AS customer_id, v AS revenue FROM xr WHERE i <= n - greatest(1, floor(n * 0.01))
"""

LORENZ_CURVE_SQL = f"""
WITH {LINES_CTE}, {_CUSTOMERS_CTE}, {_CUSTOMER_VALUES_CTE}
SELECT i, i / n AS population_share, sum(v) OVER (ORDER BY i) / t AS revenue_share FROM xr
"""

LOG_HISTOGRAM_SQL = f"""
WITH {LINES_CTE}, {_CUSTOMERS_CTE},
p AS (SELECT revenue AS v FROM cs WHERE revenue > 0),
b AS (SELECT min(v) AS xmin, max(v) AS xmax, log10(min(v)) AS lo, log10(max(v)) AS hi, median(v) AS med FROM p),
bins AS (SELECT range AS bin FROM range(34)),
edges AS (
  SELECT bin,
         CASE WHEN bin = 0 THEN xmin ELSE pow(10, lo + bin * ((hi - lo) / 34)) END AS lower,
         CASE WHEN bin = 33 THEN xmax ELSE pow(10, lo + (bin + 1) * ((hi - lo) / 34)) END AS upper,
         med FROM bins CROSS JOIN b WHERE lo IS NOT NULL)
SELECT CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper,
       (SELECT count(*) FROM p WHERE p.v >= e.lower AND (p.v < e.upper OR (e.bin = 33 AND p.v <= e.upper)))
         AS count,
       e.med AS median
FROM edges e
"""

RETURN_CONCENTRATION_SQL = f"""
WITH {LINES_CTE},
pc AS (SELECT customer_id,
              CAST(-coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DOUBLE) AS rv
       FROM norm WHERE customer_id IS NOT NULL GROUP BY customer_id),
pp AS (SELECT stock_code, CAST(-coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DOUBLE) AS rv
       FROM norm WHERE stock_code IS NOT NULL AND customer_id IS NOT NULL GROUP BY stock_code HAVING -coalesce(sum(amount) FILTER (WHERE amount < 0), 0) > 0),
ga AS (SELECT rv, row_number() OVER (ORDER BY rv) AS i FROM pc),
gr AS (SELECT rv, row_number() OVER (ORDER BY rv) AS i,
              row_number() OVER (ORDER BY rv DESC) AS j, count(*) OVER () AS n FROM pc WHERE rv > 0),
gp AS (SELECT rv, row_number() OVER (ORDER BY rv) AS i,
              row_number() OVER (ORDER BY rv DESC) AS j FROM pp)
SELECT 'customer_gini_all' AS metric,
       CASE WHEN sum(rv) = 0 THEN 0 ELSE greatest(2 * sum(i * rv) / (count(*) * sum(rv)) - (count(*) + 1) / count(*), 0) END
         AS value FROM ga
UNION ALL
SELECT 'customer_gini_returning',
       CASE WHEN sum(rv) = 0 THEN 0 ELSE greatest(2 * sum(i * rv) / (count(*) * sum(rv)) - (count(*) + 1) / count(*), 0) END
FROM gr
UNION ALL
SELECT 'top10pct_share_returning', sum(rv) FILTER (WHERE j <= greatest(1, ceil(n * 0.1))) / sum(rv) FROM gr
UNION ALL
SELECT 'product_gini',
       CASE WHEN sum(rv) = 0 THEN 0 ELSE greatest(2 * sum(i * rv) / (count(*) * sum(rv)) - (count(*) + 1) / count(*), 0) END
FROM gp
UNION ALL
SELECT 'product_top10_share', sum(rv) FILTER (WHERE j <= 10) / sum(rv) FROM gp
UNION ALL
SELECT 'total_return_value', sum(rv) FROM pc
"""
