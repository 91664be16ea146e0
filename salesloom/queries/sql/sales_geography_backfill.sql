-- uses: all_sales, current_buyers
-- The sales by place, after the master has placed those without a city.
WITH lines AS (
    SELECT s.channel, amount,
           coalesce(s.city, 'CITY NA') = 'CITY NA'
           AND coalesce(m.city, 'CITY NA') <> 'CITY NA' AS fix,
           if(fix, m.province, s.province) AS province, if(fix, m.city, s.city) AS city
    FROM all_sales s LEFT JOIN (SELECT * FROM current_buyers WHERE wins) m
      ON m.channel = s.channel AND buyer = if(s.channel = 'direct', s.customer_id, s.customer_name)
)
SELECT channel, province, city, count(*) AS line_count, count(*) FILTER (fix) AS updated_lines,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM lines GROUP BY channel, province, city
