-- uses: product_palette
-- The revenue of every week, newest first, for each company and product it bought.
WITH lines AS (
    SELECT channel, company, product, @week(invoice_date) AS period, amount_million
    FROM chart_lines
), periods AS (
    SELECT channel,
           unnest(generate_series(min(period), max(period), INTERVAL 7 DAY))::DATE AS period
    FROM lines GROUP BY channel
), cells AS (
    SELECT channel, company, product, period, @sum(amount_million)::DOUBLE AS amount
    FROM (SELECT DISTINCT channel, company, product FROM lines)
    JOIN periods USING (channel) LEFT JOIN lines USING (channel, company, product, period)
    GROUP BY ALL
)
SELECT channel, company, product, min(period) AS first_week, max(period) AS last_week,
       list(amount ORDER BY period DESC) AS data, color, stack
FROM cells JOIN product_palette USING (channel, product) GROUP BY ALL
