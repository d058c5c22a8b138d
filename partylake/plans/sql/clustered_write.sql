-- The transactions exactly as stored, whatever their file layout.
SELECT transaction_id, customer_id, amount, currency, txn_date, posted_at FROM transactions
