-- The customer list in force.
SELECT row_id, channel, customer_id, customer_name, customer_address, formal_address, city,
       province, shop_type, contact_name, longitude, latitude, error_type, updated_date
FROM customer_master
WHERE updated_date = (SELECT max(updated_date) FROM customer_master)
