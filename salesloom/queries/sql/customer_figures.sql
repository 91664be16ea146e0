-- uses: customer_lines
-- Each customer's features, with its exact spend in millions.
SELECT customer_id, company, city, last_invoice, frequency, spend, spend::DOUBLE AS monetary,
       @half_even(ages; line_count)::INTEGER AS mean_age_days, recency
FROM (
    SELECT customer_id, company, city, max(invoice_date) AS last_invoice,
           count(qty_packs) AS frequency, count(*) AS line_count, sum(age) AS ages,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) * 0.000001 AS spend,
           min(age)::INTEGER AS recency
    FROM customer_lines GROUP BY ALL
)
