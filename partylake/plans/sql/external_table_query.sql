-- Rows and exact totals per stored currency value.
SELECT currency, COUNT(*) AS rows, CAST(SUM(CAST(amount AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS total_amount
FROM transactions GROUP BY currency
