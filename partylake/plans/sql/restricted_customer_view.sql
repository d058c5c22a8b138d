-- Customers without their personal contact columns.
SELECT * EXCLUDE (email, phone, contact_info) FROM customer_profiles
