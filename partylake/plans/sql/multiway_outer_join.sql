-- Customers, basket sizes and per-user event counts, fully outer-joined on one id.
WITH c AS (SELECT customer_id AS id, name, country FROM customer_profiles),
b AS (SELECT user_id AS id, CAST(len(purchases) AS INTEGER) AS basket_size FROM purchase_baskets),
e AS (SELECT user_id AS id, COUNT(DISTINCT event_id) AS events FROM user_events
      WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT COALESCE(c.id, b.id, e.id) AS id, c.name, c.country, b.basket_size, e.events
FROM c FULL OUTER JOIN b ON c.id = b.id FULL OUTER JOIN e ON COALESCE(c.id, b.id) = e.id
