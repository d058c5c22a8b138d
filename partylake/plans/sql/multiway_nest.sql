-- Baskets and event counts left-joined onto customers, flat and packed into structs.
WITH e AS (SELECT user_id, COUNT(DISTINCT event_id) AS events FROM user_events WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT c.customer_id, c.country, b.user_id AS purchase_baskets_user_id, b.name AS purchase_baskets_name,
       e.user_id AS events_user_id, e.events AS events_events,
       {'user_id': b.user_id, 'name': b.name} AS purchase_baskets, {'user_id': e.user_id, 'events': e.events} AS events
FROM customer_profiles c LEFT JOIN purchase_baskets b ON b.user_id = c.customer_id
LEFT JOIN e ON e.user_id = c.customer_id
