-- uses: product_palette
-- Each company's revenue by family and series.
WITH slices AS (
    SELECT channel, province, city, company, sku, series_num,
           @sum(qty_mc) AS qty, @sum(amount_million) AS amount
    FROM chart_lines GROUP BY ALL
), totals AS (
    SELECT *, sum(amount) OVER (PARTITION BY channel, province, city, company, sku) AS family,
           sum(amount) OVER (PARTITION BY channel, province, city, company) AS whole
    FROM slices
)
SELECT channel, province, city, company, sku, series_num, qty::DOUBLE AS qty_mc,
       amount::DOUBLE AS amount_million, family::DOUBLE AS sku_total,
       whole::DOUBLE AS company_total,
       @percent(family; whole) AS sku_percentage, @percent(amount; whole) AS series_percentage,
       base_color
FROM totals JOIN product_palette USING (channel, sku, series_num)
