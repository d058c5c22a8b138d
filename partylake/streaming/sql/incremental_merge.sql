-- One full computation of the per-customer results (what incremental runs must equal).
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM transactions WHERE customer_id IS NOT NULL)
SELECT customer_id, COUNT(*) AS transactions,
       CAST(SUM(CAST(amount AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS total_amount, MAX(txn_date) AS last_txn_date
FROM t GROUP BY customer_id
