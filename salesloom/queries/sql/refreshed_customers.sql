-- uses: looked_up_customers, latest_master_snapshot
-- The uploaded customers, with stored coordinates in place of looked-up ones.
SELECT c.* REPLACE (
           if(k.row_id IS NULL, c.formal_address, k.formal_address) AS formal_address,
           if(k.row_id IS NULL, c.longitude, k.longitude) AS longitude,
           if(k.row_id IS NULL, c.latitude, k.latitude) AS latitude,
           if(k.row_id IS NULL OR incomplete, c.error_type, 'No_Error') AS error_type),
       k.row_id IS NOT NULL AS carried
FROM looked_up_customers c LEFT JOIN (
    SELECT * FROM latest_master_snapshot WHERE NOT isnan(longitude)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_id DESC) = 1
) k ON k.customer_id = c.customer_id
