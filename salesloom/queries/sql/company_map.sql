-- uses: city_map
-- Totals, share, marker and shade of each company in each of its cities.
WITH companies AS (
    SELECT channel, province, city, company, @sum(qty_mc) AS qty, @sum(amount_million) AS amount
    FROM chart_lines GROUP BY ALL
), sized AS (
    SELECT *, @below(edges; amount) AS size_category
    FROM companies
    JOIN (SELECT channel, @quartiles(amount) AS edges FROM companies GROUP BY ALL) USING (channel)
), places AS (
    SELECT channel, company, longitude, latitude FROM chart_lines
    QUALIFY row_number() OVER (
        PARTITION BY channel, company
        ORDER BY invoice_date, longitude NULLS LAST, latitude NULLS LAST) = 1
)
SELECT channel, province, city, company, qty::DOUBLE AS qty_mc, amount::DOUBLE AS amount_million,
       @percent(amount; c.amount_million) AS company_percentage, s.size_category,
       p.longitude, p.latitude, city_color,
       @lighten(city_color; 60 - 20 * s.size_category) AS company_color
FROM sized s JOIN city_map c USING (channel, province, city) JOIN places p USING (channel, company)
