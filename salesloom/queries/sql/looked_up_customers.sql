-- uses: address_resolution
-- Each uploaded customer once, with the result of looking its address up.
WITH customers AS (
    SELECT *, channel = 'direct' AND (customer_address IS NULL OR city IS NULL) AS incomplete
    FROM customer_sheet_rows
    WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY channel, customer_id, customer_name ORDER BY file_id DESC, row_no) = 1
)
SELECT c.*, formal_address, longitude, latitude,
       CASE WHEN incomplete THEN 'missing city or address'
            WHEN needs_confirmation THEN 'address and api calling require double confirmation'
            ELSE 'No_Error' END AS error_type
FROM customers c LEFT JOIN address_resolution
  ON full_address
   = if(incomplete, NULL, concat_ws(', ', customer_address, city, province, 'Indonesia'))
