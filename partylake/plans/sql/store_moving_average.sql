-- Trailing seven-calendar-day mean of each store's daily revenue.
WITH d AS (SELECT store_id, sale_date, CAST(SUM(CAST(revenue AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS daily_revenue
           FROM retail_lines GROUP BY store_id, sale_date)
SELECT store_id, sale_date, daily_revenue,
       CAST(AVG(daily_revenue) OVER (PARTITION BY store_id ORDER BY sale_date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DOUBLE) AS moving_avg_7d
FROM d
