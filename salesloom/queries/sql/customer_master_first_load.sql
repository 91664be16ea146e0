-- uses: looked_up_customers
-- The first snapshot.
SELECT channel, customer_id, customer_name, customer_address, formal_address,
       coalesce(city, 'CITY NA') AS city, province, shop_type, contact_name, longitude, latitude,
       error_type, DATE '2021-03-26' AS updated_date
FROM looked_up_customers
