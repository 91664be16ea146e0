-- uses: chart_lines
-- Totals of four levels of places, each with its share of the level above.
WITH totals AS (
    SELECT channel, province, city, company, count(*) AS line_count,
           @sum(qty_mc) AS qty, @sum(amount_million) AS amount
    FROM chart_lines GROUP BY channel, ROLLUP (province, city, company)
), paths AS (
    SELECT *, [part FOR part IN [channel, province, city, company] IF part IS NOT NULL] AS path
    FROM totals
)
SELECT c.channel, ['country', 'province', 'city', 'company'][len(c.path)] AS geo_level,
       c.province, c.city, c.company, c.line_count, c.qty::DOUBLE AS qty_mc,
       c.amount::DOUBLE AS amount_million, @percent(c.amount; p.amount) AS percentage
FROM paths c LEFT JOIN paths p ON p.path = array_pop_back(c.path)
