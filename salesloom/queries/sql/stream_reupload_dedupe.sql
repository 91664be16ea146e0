-- One record per direct sale.
SELECT invoice_date, sku, amount, customer_name, count(*) AS copies,
       min(system_date) AS first_batch, max(system_date) AS last_batch
FROM sales_direct GROUP BY ALL
