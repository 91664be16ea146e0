-- uses: current_buyers
-- The buyers listed more than once.
SELECT channel, buyer AS lookup_key, count(*) AS row_count,
       count(DISTINCT (city, province)) AS places, max(row_id) AS winning_row_id,
       max(city) FILTER (wins) AS city, max(province) FILTER (wins) AS province
FROM current_buyers
GROUP BY channel, buyer HAVING count(*) > 1
