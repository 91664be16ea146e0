-- uses: segmented_customers, segment_bars
-- The four measures of each customer.
SELECT customer_id, company, city, measure, segment,
       [mean_age_days, recency, frequency, @round(spend)::DOUBLE][n] AS measure_value, color
FROM segmented_customers JOIN segment_bars USING (segment)
