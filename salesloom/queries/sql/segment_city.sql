-- uses: segmented_customers, segment_bars
-- The four measures per segment and city.
SELECT segment, city, measure,
       [@half_even(ages; size), @half_even(recencies; size), @half_even(purchases; size),
        @round(sales)::DOUBLE][n] AS measure_value, color
FROM (
    SELECT segment, city, count(*) AS size, sum(mean_age_days) AS ages, sum(recency) AS recencies,
           sum(frequency) AS purchases, sum(spend) AS sales
    FROM segmented_customers GROUP BY ALL
) JOIN segment_bars USING (segment)
