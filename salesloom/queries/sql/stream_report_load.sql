-- uses: loaded_sales
-- The rows that the report stream appends.
SELECT channel, invoice_date, customer_id, customer_name, sku, series_num, qty_mc, qty_packs,
       amount, city, province, system_date
FROM loaded_sales
