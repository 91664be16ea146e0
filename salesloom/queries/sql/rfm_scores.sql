-- uses: customer_figures
-- Each customer's three scores and their mean.
WITH edges AS (
    SELECT *, (SELECT @quartiles(recency) FROM customer_figures) AS recency_edges,
           (SELECT @quartiles(spend) FROM customer_figures) AS spend_edges,
           min(frequency) OVER () AS low, (max(frequency) OVER () - low) / 4 AS width
    FROM customer_figures
)
SELECT customer_id, company, city, 4 - @below(recency_edges; recency) AS r_score,
       1 + @below([low + width, low + 2 * width, low + 3 * width]; frequency) AS f_score,
       1 + @below(spend_edges; spend) AS m_score, (r_score + f_score + m_score) / 3 AS rfm_score
FROM edges
