-- uses: chart_lines, chart_windows
-- How many records each document holds, and their revenue. A record is a key, a key's revenue is
-- rounded per period, and a zero-filled chart has a record for each key and each period.
WITH lines AS (
    SELECT *, @week(invoice_date)::TEXT AS week, @month(invoice_date)::TEXT AS month
    FROM chart_lines JOIN chart_windows USING (channel)
    WHERE invoice_date BETWEEN cutoff AND last_day
), charts(doc_target, graph_type, key_columns, period_column, zero_filled) AS (
    VALUES ('web', 'top_locations', ['province', 'city'], NULL, false),
           ('web', 'top_companies', ['company'], NULL, false),
           ('web', 'top_products', ['product'], NULL, false),
           ('web', 'province_map', ['province'], NULL, false),
           ('web', 'city_map', ['province', 'city'], NULL, false),
           ('web', 'company_map', ['province', 'city', 'company'], NULL, false),
           ('web', 'company_doughnut', ['province', 'city', 'company', 'product'], NULL, false),
           ('web', 'city_product_bars', ['city'], 'product', true),
           ('web', 'company_product_bars', ['company'], 'product', true),
           ('web', 'city_company_bars', ['city', 'company'], 'product', true),
           ('web', 'company_weekly_bars', ['company', 'product'], 'week', false),
           ('mobile', 'monthly_country', ['month'], NULL, false),
           ('mobile', 'monthly_province', ['province'], 'month', true),
           ('mobile', 'monthly_city', ['city'], 'month', true),
           ('mobile', 'monthly_company', ['company'], 'month', true),
           ('mobile', 'monthly_company_products', ['company', 'product'], 'month', false)
), labelled AS (
    SELECT *, MAP {'province': province, 'city': city, 'company': company, 'product': product,
                   'week': week, 'month': month} AS labels,
           unnest((SELECT list(graph_type) FROM charts)) AS graph_type
    FROM lines
), cells AS (
    SELECT channel, dt_range, graph_type, [labels[name] FOR name IN key_columns] AS key,
           labels[period_column] AS period, @sum(amount_million) AS amount
    FROM labelled JOIN charts USING (graph_type) GROUP BY ALL
), documents AS (
    SELECT *, unnest((SELECT list(graph_type) FROM charts)) AS graph_type FROM chart_windows
)
SELECT doc_target, channel AS category, dt_range, graph_type, cutoff,
       count(DISTINCT key) * if(zero_filled, count(DISTINCT period), 1) AS record_count,
       coalesce(sum(amount), 0)::DOUBLE AS total_million
FROM documents JOIN charts USING (graph_type) LEFT JOIN cells USING (channel, dt_range, graph_type)
WHERE channel = 'direct' OR graph_type <> 'top_locations'
GROUP BY doc_target, channel, dt_range, graph_type, cutoff, zero_filled
