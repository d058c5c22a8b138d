-- One row per address-book entry with the address expanded.
WITH e AS (SELECT customer_id, UNNEST(map_entries(address_book)) AS kv FROM customer_profiles)
SELECT customer_id, kv.key AS address_kind, kv.value.street AS street, kv.value.city AS city,
       kv.value.state AS state, kv.value.zip AS zip
FROM e
