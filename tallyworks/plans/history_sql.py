"""Reference SQL (DuckDB dialect) for the month-end history: every invoice at every month end."""

from __future__ import annotations

from tallyworks.plans.reference_sql import CURATION_CTES

_MONTH_ENDS = "WITH" + CURATION_CTES + """,
month_ends AS (
    SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
    FROM (SELECT date_trunc('month', min(invoice_date)) AS a, date_trunc('month', max(invoice_date)) AS b FROM trusted),
         LATERAL unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS s(m)
),
cash AS (SELECT invoice_id, payment_date AS day, -payment_amount AS amount FROM payments
         UNION ALL SELECT invoice_id, adjustment_date, adjustment_amount FROM adjustments),
changed AS (
    SELECT m.month_end, c.invoice_id, sum(c.amount) AS amount FROM month_ends m JOIN cash c ON c.day <= m.month_end GROUP BY ALL
),
standing AS (
    SELECT m.month_end, t.invoice_id, CAST(t.invoice_amount + coalesce(c.amount, 0) AS DECIMAL(18,2)) AS balance,
           CASE WHEN t.due_date IS NULL THEN 'REVIEW' WHEN m.month_end <= t.due_date THEN 'CURRENT'
                WHEN m.month_end - t.due_date <= 30 THEN '1-30' WHEN m.month_end - t.due_date <= 60 THEN '31-60'
                WHEN m.month_end - t.due_date <= 90 THEN '61-90' ELSE '90+' END AS bucket
    FROM month_ends m JOIN trusted t ON t.invoice_date <= m.month_end
    LEFT JOIN changed c ON c.invoice_id = t.invoice_id AND c.month_end = m.month_end
)"""

MONTH_END_AR_HISTORY_SQL = _MONTH_ENDS + """
SELECT month_end, bucket AS aging_bucket, count(*) AS invoice_count, CAST(sum(balance) AS DECIMAL(18,2)) AS outstanding_ar
FROM standing WHERE balance > 0.01 GROUP BY ALL"""

RECEIVABLES_ROLL_RATES_SQL = _MONTH_ENDS + """,
moved AS (
    SELECT a.month_end, a.bucket AS from_bucket, CASE WHEN b.balance > 0.01 THEN b.bucket ELSE 'CLOSED' END AS to_bucket,
           count(*) AS invoice_count, CAST(sum(a.balance) AS DECIMAL(18,2)) AS from_balance,
           CAST(sum(b.balance) AS DECIMAL(18,2)) AS to_balance
    FROM standing a JOIN standing b ON b.invoice_id = a.invoice_id AND b.month_end = last_day(a.month_end + INTERVAL 1 DAY)
    WHERE a.balance > 0.01 GROUP BY ALL
)
SELECT *, CAST(from_balance AS DOUBLE) / CAST(sum(from_balance) OVER (PARTITION BY month_end, from_bucket) AS DOUBLE) AS roll_rate
FROM moved"""

HISTORY_SQL = {"month_end_ar_history": MONTH_END_AR_HISTORY_SQL, "receivables_roll_rates": RECEIVABLES_ROLL_RATES_SQL}
