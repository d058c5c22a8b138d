-- Products ranked by exact total revenue within each store, ties sharing a rank.
WITH t AS (SELECT store_id, product_id, CAST(SUM(CAST(revenue AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS total_revenue
           FROM retail_lines GROUP BY store_id, product_id)
SELECT store_id, product_id, total_revenue,
       CAST(RANK() OVER (PARTITION BY store_id ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS product_rank
FROM t
