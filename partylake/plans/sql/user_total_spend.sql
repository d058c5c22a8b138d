-- Exact total of the non-null purchase prices of each non-empty basket.
WITH x AS (SELECT user_id, name, UNNEST(purchases) AS p FROM purchase_baskets WHERE len(purchases) > 0)
SELECT user_id, any_value(name) AS name, CAST(SUM(CAST(p.price AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS total_spent
FROM x GROUP BY user_id
