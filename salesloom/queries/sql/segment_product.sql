-- uses: segmented_customers, segment_bars
-- The four measures per segment and product.
SELECT segment, product, measure,
       [@half_even(ages; size), @half_even(recencies; size), purchases, sales][n] AS measure_value,
       color
FROM (
    SELECT segment, product, count(*) AS size, sum(age) AS ages, sum(recency) AS recencies,
           count(qty_packs) AS purchases, @sum(amount_million)::DOUBLE AS sales
    FROM customer_lines JOIN segmented_customers USING (customer_id, company, city) GROUP BY ALL
) JOIN segment_bars USING (segment)
