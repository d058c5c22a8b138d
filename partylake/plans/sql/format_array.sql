-- Name, past addresses and contacts as display strings.
SELECT customer_id, first_name || ' ' || last_name AS full_name,
       array_to_string(list_transform(past_addresses,
           lambda a: a.street || ', ' || a.city || ', ' || a.state || ' ' || a.zip), '; ') AS formatted_addresses,
       array_to_string(list_transform(contact_info,
           lambda c: upper(c.type) || ': ' || c.value || ' (Primary: ' || c.is_primary || ')'), '; ') AS formatted_contact_info
FROM customer_profiles
