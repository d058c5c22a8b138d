-- Name, single address and contacts as display strings.
SELECT customer_id, first_name || ' ' || last_name AS full_name,
       address.street || ', ' || address.city || ', ' || address.state || ' ' || address.zip AS formatted_address,
       array_to_string(list_transform(contact_info,
           lambda c: upper(c.type) || ': ' || c.value || ' (Primary: ' || c.is_primary || ')'), '; ') AS formatted_contact_info
FROM customer_profiles
