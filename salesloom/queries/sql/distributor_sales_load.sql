-- uses: loaded_sales
-- The rows appended to the distributor sales.
SELECT * EXCLUDE (channel, customer_id, customer_address)
FROM loaded_sales WHERE channel = 'distributor'
