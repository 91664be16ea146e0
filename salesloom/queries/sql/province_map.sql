-- uses: chart_lines, map_colors
-- Totals, share and colour of each province.
WITH provinces AS (
    SELECT channel, province, @sum(qty_mc) AS qty, @sum(amount_million) AS amount
    FROM chart_lines GROUP BY ALL
), shares AS (
    SELECT *, sum(amount) OVER (PARTITION BY channel) AS total,
           (row_number() OVER (PARTITION BY channel ORDER BY province) - 1) % 16 AS color_no
    FROM provinces
)
SELECT channel, province, qty::DOUBLE AS qty_mc, amount::DOUBLE AS amount_million,
       total::DOUBLE AS total_revenue, @percent(amount; total) AS percentage,
       color AS province_color
FROM shares JOIN map_colors USING (color_no)
