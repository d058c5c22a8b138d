-- Daily per-country transactions and exact totals from 2025-07-01.
WITH t AS (SELECT DISTINCT ON (transaction_id) transaction_id, customer_id, amount, txn_date FROM transactions)
SELECT t.txn_date, c.country, COUNT(DISTINCT t.transaction_id) AS transactions,
       CAST(SUM(CAST(t.amount AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS total_amount
FROM t JOIN customer_profiles c ON t.customer_id = c.customer_id
WHERE t.txn_date >= DATE '2025-07-01'
GROUP BY t.txn_date, c.country
