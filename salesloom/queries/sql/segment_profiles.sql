-- uses: segmented_customers
-- Size, mean scores and revenue of each segment.
SELECT segment, count(*) AS customers, avg(r_score) AS mean_r_score, avg(f_score) AS mean_f_score,
       avg(m_score) AS mean_m_score, avg(rfm_score) AS mean_rfm_score,
       sum(spend)::DOUBLE AS monetary
FROM segmented_customers GROUP BY segment
