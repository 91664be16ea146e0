-- uses: all_sales
-- The history without lines repeated from the batch before.
WITH lines AS (
    SELECT *, dense_rank() OVER (PARTITION BY channel ORDER BY system_date) AS batch FROM all_sales
)
SELECT channel, system_date, invoice_date, customer_name, sku, series_num, qty_packs, amount
FROM lines l
WHERE NOT EXISTS (
    SELECT 1 FROM lines e
    WHERE e.channel = l.channel AND e.batch = l.batch - 1 AND e.invoice_date = l.invoice_date
      AND e.sku = l.sku AND e.customer_name = l.customer_name
      AND e.amount IS NOT DISTINCT FROM l.amount)
