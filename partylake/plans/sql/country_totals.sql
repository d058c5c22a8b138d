-- Exact totals and distinct transactions per customer country (retried copies once).
WITH t AS (SELECT DISTINCT ON (transaction_id) transaction_id, customer_id, amount FROM transactions)
SELECT c.country, CAST(SUM(CAST(t.amount AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS total_amount,
       COUNT(DISTINCT t.transaction_id) AS transactions
FROM t JOIN customer_profiles c ON t.customer_id = c.customer_id
GROUP BY c.country
