-- uses: uploaded_lines, buyers_after_refresh, customer_address_errors
-- One record per error of the run.
WITH missing AS (
    SELECT channel, if(channel = 'direct', customer_id, customer_name) AS buyer FROM uploaded_lines
    EXCEPT SELECT channel, buyer FROM buyers_after_refresh
), records AS (
    SELECT 'transaction_error' AS report_type, channel, customer_name, sku, invoice_date, qty_mc
    FROM uploaded_lines WHERE quarantined OR qty_mc < 0 AND NOT repeated
    UNION ALL BY NAME
    SELECT 'missing_customer_error' AS report_type, channel,
           if(channel = 'direct', buyer, NULL) AS customer_id,
           if(channel = 'direct', NULL, buyer) AS customer_name
    FROM missing WHERE buyer IS NOT NULL
    UNION ALL BY NAME
    SELECT 'customer_error' AS report_type, * FROM customer_address_errors
)
SELECT report_type, channel, customer_id, customer_name, sku, invoice_date, qty_mc, city,
       customer_address, error_type
FROM records
