-- Each retail line with its store's exact revenue total of that day.
SELECT line_id, store_id, sale_date, revenue,
       CAST(SUM(CAST(revenue AS DECIMAL(38,2))) OVER (PARTITION BY store_id, sale_date) AS DECIMAL(38,2)) AS daily_total
FROM retail_lines
