-- The newest record of each customer ever listed.
SELECT channel, customer_id, row_id, customer_name, customer_address, city, province, shop_type,
       longitude, latitude, updated_date,
       min(updated_date) OVER (PARTITION BY channel, customer_id) AS first_listed,
       updated_date = max(updated_date) OVER () AS still_listed
FROM customer_master
QUALIFY row_number() OVER (
    PARTITION BY channel, customer_id ORDER BY updated_date DESC, row_id DESC) = 1
