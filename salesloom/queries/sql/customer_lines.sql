-- The direct sales that belong to a customer, with their age in days.
WITH cut AS (
    SELECT *, split_part(customer_name, '(', 1) AS name,
           split_part(coalesce(city, 'City Na'), ',', 1) AS town,
           max(invoice_date) OVER () - invoice_date AS age
    FROM sales_direct
)
SELECT @strip(customer_id) AS customer_id, @strip(name) AS company, @strip(title) AS city,
       @strip(sku) || '; Series ' || @strip(series_num) AS product,
       invoice_date, age, qty_packs, amount, amount_million
FROM (SELECT *, @title(town) AS title FROM cut) WHERE customer_id IS NOT NULL
