"""Reference SQL (DuckDB dialect) stating what the follow-up jobs return."""

from __future__ import annotations

from tallyworks.plans.reference_sql import AGED_CTES, CURATION_CTES

DUNNING_LETTER_SCHEDULE_SQL = "WITH" + AGED_CTES + """,
open_invoices AS (
    SELECT *, coalesce(due_date, invoice_date + payment_terms_days) AS due FROM aged WHERE positive_outstanding_amount > 0.01
),
reminders AS (
    SELECT o.invoice_id, min(o.due + 1 + 30 * n.k) AS day, min(n.k) AS k
    FROM open_invoices o JOIN (SELECT CAST(range AS INTEGER) AS k FROM range(200)) n ON o.due + 1 + 30 * n.k >= o.as_of_date
    GROUP BY o.invoice_id
)
SELECT invoice_id, customer_id, positive_outstanding_amount AS outstanding_amount, due AS effective_due_date,
       CAST(date_diff('day', due, as_of_date) AS INTEGER) AS days_past_due, day AS next_reminder_date,
       CASE WHEN k >= 3 THEN 4 ELSE k + 1 END AS escalation_step
FROM open_invoices LEFT JOIN reminders USING (invoice_id)"""

CASH_APPLICATION_SUGGESTIONS_SQL = "WITH" + CURATION_CTES + """,
pairs AS (
    SELECT u.payment_id, r.invoice_id, r.customer_id, min(u.payment_date) AS payment_date, r.outstanding_amount AS payment_amount
    FROM unapplied u JOIN rec r ON r.customer_id = u.customer_id AND r.outstanding_amount = u.payment_amount
    WHERE r.outstanding_amount > 0.01 GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM pairs q WHERE q.payment_id = p.payment_id) AS candidate_count FROM pairs p"""

OVERPAYMENT_REVIEW_SQL = "WITH" + CURATION_CTES + """,
deliveries AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id, invoice_id, customer_id, payment_date, payment_amount,
                                 payment_method, loaded_at) AS delivery FROM payments
),
figures AS (
    SELECT r.invoice_id, r.customer_id, -r.outstanding_amount AS overpaid, r.paid_amount, r.invoice_amount,
           count(d.payment_id) AS n, CAST(coalesce(sum(d.payment_amount), 0) AS DECIMAL(18,2)) AS again
    FROM rec r LEFT JOIN deliveries d ON d.invoice_id = r.invoice_id AND d.delivery > 1
    WHERE r.reconciliation_status = 'OVERPAID' GROUP BY ALL
)
SELECT invoice_id, customer_id, overpaid AS overpaid_amount, n AS repeated_delivery_count, again AS repeated_delivery_amount,
       greatest(overpaid - again, 0) AS refundable_amount,
       CASE WHEN overpaid - again <= 0.01 THEN 'REPEATED_DELIVERY'
            WHEN paid_amount - again <= invoice_amount + 0.01 THEN 'ADJUSTMENT' ELSE 'CUSTOMER_OVERPAID' END AS overpayment_reason
FROM figures"""

REVENUE_LEAKAGE_BY_MONTH_SQL = "WITH" + CURATION_CTES + """,
entries AS (
    SELECT invoice_date, 'invoice' AS entry, invoice_amount AS amount FROM trusted
    UNION ALL SELECT invoice_date, 'quarantined', invoice_amount FROM quarantined
    UNION ALL SELECT t.invoice_date, 'cash', p.payment_amount FROM payments p JOIN trusted t USING (invoice_id)
    UNION ALL SELECT t.invoice_date, CASE WHEN lower(trim(a.adjustment_type)) IN ('credit', 'refund', 'write_off', 'reversal')
                                          THEN lower(trim(a.adjustment_type)) ELSE 'other' END, a.adjustment_amount
    FROM adjustments a JOIN trusted t USING (invoice_id)
),
months AS (
    SELECT strftime(invoice_date, '%Y-%m') AS year_month,
           coalesce(sum(amount) FILTER (entry = 'invoice'), 0) AS invoiced_value,
           coalesce(sum(amount) FILTER (entry = 'credit'), 0) AS credits,
           coalesce(sum(amount) FILTER (entry = 'refund'), 0) AS refunds,
           coalesce(sum(amount) FILTER (entry = 'write_off'), 0) AS write_offs,
           coalesce(sum(amount) FILTER (entry = 'reversal'), 0) AS reversals,
           coalesce(sum(amount) FILTER (entry = 'other'), 0) AS other_adjustments,
           coalesce(sum(amount) FILTER (entry = 'cash'), 0) AS collected,
           coalesce(sum(amount) FILTER (entry = 'quarantined'), 0) AS quarantined_value
    FROM entries GROUP BY 1
)
SELECT *, CASE WHEN invoiced_value > 0.01 THEN
       -CAST(credits + refunds + write_offs + reversals + other_adjustments AS DOUBLE) / CAST(invoiced_value AS DOUBLE) END AS leakage_rate
FROM months"""

CUSTOMER_PAYMENT_BEHAVIOUR_SQL = "WITH" + AGED_CTES + """,
last_payments AS (
    SELECT t.*, max(p.payment_date) AS paid_on, d.as_of_date
    FROM trusted t JOIN payments p USING (invoice_id) CROSS JOIN report_date d
    WHERE p.payment_date <= d.as_of_date GROUP BY ALL
),
used AS (
    SELECT customer_id, date_trunc('quarter', paid_on) AS quarter, date_diff('day', invoice_date, paid_on) AS days,
           CASE WHEN paid_on > due_date THEN 1.0 ELSE 0.0 END AS late
    FROM last_payments WHERE paid_on >= date_trunc('quarter', as_of_date) - INTERVAL 9 MONTH
),
quarters AS (SELECT customer_id, quarter, median(days) AS days, avg(late) AS late FROM used GROUP BY ALL),
trends AS (
    SELECT a.customer_id, b.days - a.days AS days, b.late - a.late AS late FROM quarters a JOIN quarters b USING (customer_id)
    WHERE a.quarter < b.quarter AND a.quarter = (SELECT min(quarter) FROM quarters q WHERE q.customer_id = a.customer_id)
      AND b.quarter = (SELECT max(quarter) FROM quarters q WHERE q.customer_id = a.customer_id)
),
totals AS (SELECT customer_id, count(*) AS n, median(days) AS days, avg(late) AS late FROM used GROUP BY ALL)
SELECT c.customer_id, coalesce(t.n, 0) AS paid_invoice_count, t.days AS median_days_to_pay, t.late AS late_paid_share,
       r.days AS days_to_pay_trend, r.late AS late_share_trend
FROM customers c LEFT JOIN totals t USING (customer_id) LEFT JOIN trends r USING (customer_id)"""

FACT_INVOICE_SQL = "WITH" + AGED_CTES + """
SELECT invoice_id, customer_id, invoice_date, due_date, invoice_amount, adjustment_amount, net_amount_due, paid_amount,
       outstanding_amount, positive_outstanding_amount, credit_balance_amount, payment_count, days_to_last_payment,
       paid_late, days_past_due, aging_bucket, is_overdue, reconciliation_status
FROM aged"""

FOLLOW_UP_SQL = {
    "dunning_letter_schedule": DUNNING_LETTER_SCHEDULE_SQL,
    "cash_application_suggestions": CASH_APPLICATION_SUGGESTIONS_SQL,
    "overpayment_review": OVERPAYMENT_REVIEW_SQL,
    "revenue_leakage_by_month": REVENUE_LEAKAGE_BY_MONTH_SQL,
    "customer_payment_behaviour": CUSTOMER_PAYMENT_BEHAVIOUR_SQL,
    "fact_invoice": FACT_INVOICE_SQL,
}
