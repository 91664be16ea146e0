-- uses: customer_figures
-- The four features, each scaled from 0 to 1.
SELECT customer_id, company, city,
       @scaled(frequency) AS frequency_scaled, @scaled(monetary) AS monetary_scaled,
       @scaled(mean_age_days) AS age_scaled, @scaled(recency) AS recency_scaled
FROM customer_figures
