-- Transactions per year and month of txn_date, repeats included.
SELECT CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month, COUNT(*) AS rows
FROM transactions GROUP BY 1, 2
