-- Orders whose latest change by (changed_at, change_id) is an insert or update.
WITH d AS (SELECT DISTINCT ON (change_id) * FROM order_changes),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM d)
SELECT order_id, customer_id, order_date, amount, status FROM r WHERE rn = 1 AND change_op <> 'DELETE'
