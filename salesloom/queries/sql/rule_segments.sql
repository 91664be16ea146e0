-- uses: rfm_scores
-- Four named groups by recency and spend scores.
WITH clustered AS (
    SELECT *, 4 - 2 * (m_score >= 3)::INTEGER - (r_score >= 3)::INTEGER AS cluster_no
    FROM rfm_scores
), names AS (
    SELECT cluster_no, ['The Star Performer', 'High Spender', 'Loyal Spender', 'Low Spender']
           [row_number() OVER (ORDER BY avg(r_score + f_score + m_score) DESC, cluster_no)]
           AS segment
    FROM clustered GROUP BY cluster_no
)
SELECT customer_id, company, city, rfm_score, cluster_no, segment
FROM clustered JOIN names USING (cluster_no)
