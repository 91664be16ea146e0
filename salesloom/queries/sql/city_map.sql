-- uses: chart_lines, map_colors
-- Totals, share, marker and colour of each city.
WITH cities AS (
    SELECT channel, province, city, @sum(qty_mc) AS qty, @sum(amount_million) AS amount,
           (row_number() OVER (PARTITION BY channel, province ORDER BY city) - 1) % 16 AS color_no
    FROM chart_lines GROUP BY channel, province, city
), provinces AS (
    SELECT channel, province, @sum(amount_million) AS total FROM chart_lines GROUP BY ALL
), quartiles AS (
    SELECT channel, @quartiles(amount) AS edges FROM cities GROUP BY channel
), places AS (
    SELECT channel, city, longitude, latitude FROM chart_lines
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY channel, city ORDER BY invoice_date, longitude, latitude) = 1
)
SELECT channel, province, city, qty::DOUBLE AS qty_mc, amount::DOUBLE AS amount_million,
       total::DOUBLE AS province_total, @percent(amount; total) AS city_percentage,
       @below(edges; amount) AS size_category, longitude, latitude, color AS city_color
FROM cities JOIN provinces USING (channel, province) JOIN quartiles USING (channel)
JOIN map_colors USING (color_no) LEFT JOIN places USING (channel, city)
