-- uses: all_sales
-- The stored rows that break the validation rule.
SELECT channel, system_date, customer_name, sku, invoice_date, qty_mc
FROM all_sales
WHERE qty_mc < 0 OR sku IS NULL OR series_num IS NULL OR customer_name IS NULL
   OR invoice_date IS NULL OR system_date IS NULL
