-- uses: chart_lines
-- Every week between a channel's first and last sale.
WITH lines AS (
    SELECT channel, @week(invoice_date) AS beg_date, amount_million FROM chart_lines
), weeks AS (
    SELECT channel,
           unnest(generate_series(min(beg_date), max(beg_date), INTERVAL 7 DAY))::DATE AS beg_date
    FROM lines GROUP BY channel
)
SELECT channel, beg_date, beg_date + 6 AS end_date, week(beg_date)::INTEGER AS iso_week,
       concat(beg_date, ' to ', end_date, ' week ', iso_week) AS label,
       (row_number() OVER (PARTITION BY channel ORDER BY beg_date DESC))::INTEGER AS slot,
       @sum(amount_million)::DOUBLE AS amount_million
FROM weeks LEFT JOIN lines USING (channel, beg_date) GROUP BY channel, beg_date
