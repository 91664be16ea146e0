-- uses: rule_segments
-- Each customer's features, scores and segment.
SELECT * FROM customer_figures
JOIN rfm_scores USING (customer_id, company, city)
JOIN rule_segments USING (customer_id, company, city, rfm_score)
