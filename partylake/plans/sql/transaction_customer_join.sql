-- Every transaction row whose customer exists, with the customer's name and country.
SELECT t.transaction_id, t.customer_id, t.amount, t.currency, t.txn_date, c.name, c.country
FROM transactions t JOIN customer_profiles c ON t.customer_id = c.customer_id
