-- Name, typed address book and contacts as display strings.
SELECT customer_id, first_name || ' ' || last_name AS full_name,
       array_to_string(list_transform(map_entries(address_book),
           lambda e: upper(e.key) || ': ' || e.value.street || ', ' || e.value.city || ', ' || e.value.state || ' '
                || e.value.zip), '; ') AS addresses,
       array_to_string(list_transform(contact_info,
           lambda c: upper(c.type) || ': ' || c.value || ' (Primary: ' || c.is_primary || ')'), '; ') AS contact_info
FROM customer_profiles
