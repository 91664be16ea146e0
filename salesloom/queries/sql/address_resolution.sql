-- uses: customer_sheet_rows
-- Each uploaded address, shortened from the left until it is known.
WITH RECURSIVE known AS (
    SELECT * FROM geo_reference
    WHERE NOT isnan(longitude) AND NOT isnan(latitude)
    QUALIFY row_number() OVER (PARTITION BY address_key ORDER BY geo_id) = 1
), attempts AS (
    SELECT DISTINCT concat_ws(', ', customer_address, city, province, 'Indonesia') AS full_address,
           full_address AS address_key, 0 AS drops
    FROM customer_sheet_rows
    WHERE channel <> 'direct' OR customer_address IS NOT NULL AND city IS NOT NULL
    UNION ALL
    SELECT full_address, regexp_replace(address_key, '^[^,]*, *', ''), drops + 1
    FROM attempts
    WHERE contains(address_key, ',') AND address_key NOT IN (SELECT address_key FROM known)
)
SELECT full_address, formatted_address AS formal_address, longitude, latitude,
       if(geo_id IS NULL, NULL, drops) AS parts_dropped,
       geo_id IS NULL OR drops > 0 AS needs_confirmation
FROM attempts LEFT JOIN known USING (address_key)
QUALIFY drops = max(drops) OVER (PARTITION BY full_address)
