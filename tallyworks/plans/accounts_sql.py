"""Reference SQL (DuckDB dialect) for statements, exceptions, late postings and the cash outlook."""

from __future__ import annotations

from tallyworks.plans.reference_sql import AGED_CTES, CURATION_CTES

LEDGER_EXCEPTION_WORKLIST_SQL = """
SELECT 'duplicate_invoice_rows' AS rule, invoice_id AS record_id, invoice_amount AS amount, CAST(NULL AS VARCHAR) AS suggested_value
FROM invoices WHERE invoice_id IN (SELECT invoice_id FROM invoices GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'missing_invoice_customer_id', invoice_id, invoice_amount,
       (SELECT CASE WHEN count(DISTINCT o.customer_id) = 1 THEN min(o.customer_id) END
        FROM invoices o SEMI JOIN customers USING (customer_id) WHERE o.invoice_id = i.invoice_id)
FROM invoices i WHERE customer_id IS NULL
UNION ALL
SELECT 'orphan_invoice_customer_refs', invoice_id, invoice_amount,
       (SELECT CASE WHEN count(DISTINCT c.customer_id) = 1 THEN min(c.customer_id) END
        FROM customers c WHERE lower(trim(c.customer_id)) = lower(trim(i.customer_id)))
FROM invoices i WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL
SELECT 'invalid_invoice_due_dates', invoice_id, invoice_amount,
       (SELECT strftime(i.invoice_date + min(c.payment_terms_days), '%Y-%m-%d') FROM customers c WHERE c.customer_id = i.customer_id)
FROM invoices i WHERE due_date < invoice_date
UNION ALL
SELECT 'orphan_payment_invoice_refs', payment_id, payment_amount,
       (SELECT CASE WHEN count(DISTINCT i.invoice_id) = 1 THEN min(i.invoice_id) END
        FROM invoices i WHERE lower(trim(i.invoice_id)) = lower(trim(p.invoice_id)))
FROM payments p WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_id = p.invoice_id)
UNION ALL
SELECT 'nonpositive_payments', payment_id, payment_amount, NULL FROM payments WHERE payment_amount <= 0
UNION ALL
SELECT 'nonpositive_expenses', expense_id, amount, NULL FROM expenses WHERE amount <= 0"""

CUSTOMER_ACCOUNT_STATEMENT_SQL = "WITH" + CURATION_CTES + """,
entries AS (
    SELECT customer_id, invoice_date AS entry_date, 1 AS place, 'invoice' AS entry_type, invoice_id AS document_id, invoice_id,
           invoice_amount AS amount FROM trusted
    UNION ALL
    SELECT t.customer_id, adjustment_date, 2, 'adjustment', adjustment_id, invoice_id, adjustment_amount
    FROM adjustments JOIN trusted t USING (invoice_id)
    UNION ALL
    SELECT t.customer_id, payment_date, 3, 'payment', payment_id, invoice_id, -payment_amount
    FROM payments JOIN trusted t USING (invoice_id)
)
SELECT customer_id, row_number() OVER entry AS entry_no, entry_date, entry_type, document_id, invoice_id, amount,
       CAST(sum(coalesce(amount, 0)) OVER (entry ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS balance
FROM entries
WINDOW entry AS (PARTITION BY customer_id ORDER BY entry_date, place, document_id, invoice_id, amount NULLS FIRST)"""

LATE_POSTING_HISTORY_SQL = "WITH" + CURATION_CTES + """,
records AS (
    SELECT 'invoiced_value' AS measure, t.invoice_date AS day, f.loaded_at, t.invoice_amount AS amount
    FROM trusted t JOIN first_copies f USING (invoice_id)
    UNION ALL SELECT 'cash_received', payment_date, loaded_at, payment_amount FROM payments
    UNION ALL SELECT 'expense', expense_date, loaded_at, amount FROM expenses
),
posted AS (
    SELECT measure, CAST(date_trunc('month', day) AS DATE) AS business_month, CAST(date_trunc('month', loaded_at) AS DATE) AS posted_month,
           count(*) AS record_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS posted_amount
    FROM records GROUP BY ALL
)
SELECT a.*, CAST(sum(b.posted_amount) FILTER (b.posted_month <= a.posted_month) AS DECIMAL(18,2)) AS known_amount,
       CASE WHEN sum(b.posted_amount) <> 0 THEN CAST(sum(b.posted_amount) FILTER (b.posted_month <= a.posted_month) AS DOUBLE)
            / CAST(sum(b.posted_amount) AS DOUBLE) END AS known_share
FROM posted a JOIN posted b USING (measure, business_month) GROUP BY ALL"""

OPEN_INVOICE_CASH_OUTLOOK_SQL = "WITH RECURSIVE" + AGED_CTES + """,
judged AS (
    SELECT coalesce(payment_terms_days, -1) AS terms, positive_outstanding_amount AS balance, positive_outstanding_amount > 0.01 AS waits,
           CASE WHEN positive_outstanding_amount > 0.01 THEN as_of_date - invoice_date
                ELSE greatest(last_payment_date - invoice_date, 0) END AS age
    FROM aged WHERE positive_outstanding_amount > 0.01 OR (positive_outstanding_amount <= 0.01 AND last_payment_date IS NOT NULL)
),
ended AS (SELECT terms, age, count(*) AS n FROM judged WHERE NOT waits GROUP BY ALL),
rates AS (
    SELECT e.terms, e.age, any_value(e.n) / count(*) AS rate FROM ended e JOIN judged b ON b.terms = e.terms AND b.age >= e.age GROUP BY ALL
),
future AS (
    SELECT terms, age, 0 AS day, CAST(sum(balance) AS DOUBLE) AS unpaid, CAST(0 AS DOUBLE) AS paid FROM judged WHERE waits GROUP BY ALL
    UNION ALL
    SELECT f.terms, f.age, f.day + 1, f.unpaid * (1 - coalesce(r.rate, 0)), f.unpaid * coalesce(r.rate, 0)
    FROM future f LEFT JOIN rates r ON r.terms = f.terms AND r.age = f.age + f.day + 1 WHERE f.day < 56
)
SELECT CAST(w AS INTEGER) AS week_number, CAST((SELECT as_of_date FROM report_date) + CAST(7 * w - 6 AS INTEGER) AS DATE) AS week_start,
       coalesce((SELECT sum(paid) FROM future WHERE day BETWEEN 7 * w - 6 AND 7 * w), 0) AS expected_collections,
       coalesce((SELECT sum(unpaid) FROM future WHERE day = 7 * w), 0) AS remaining_balance
FROM range(1, 9) AS weeks(w)"""

ACCOUNTS_SQL = {
    "ledger_exception_worklist": LEDGER_EXCEPTION_WORKLIST_SQL,
    "customer_account_statement": CUSTOMER_ACCOUNT_STATEMENT_SQL,
    "late_posting_history": LATE_POSTING_HISTORY_SQL,
    "open_invoice_cash_outlook": OPEN_INVOICE_CASH_OUTLOOK_SQL,
}
