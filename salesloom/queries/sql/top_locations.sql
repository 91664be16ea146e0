-- uses: chart_lines
-- The cities of the direct channel by revenue.
SELECT *, row_number() OVER (ORDER BY amount_million DESC, province, city) AS place
FROM (
    SELECT province, city,
           @sum(qty_mc)::DOUBLE AS qty_mc, @sum(amount_million)::DOUBLE AS amount_million
    FROM chart_lines WHERE channel = 'direct' GROUP BY ALL
)
