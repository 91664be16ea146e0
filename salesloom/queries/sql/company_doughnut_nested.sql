-- uses: company_doughnut
-- The doughnut rows of each company as one record.
WITH families AS (
    SELECT channel, province, city, company, company_total, sku, sku_total, sku_percentage,
           base_color,
           list({series: 'series ' || series_num, qty_mc: qty_mc, amount_million: amount_million,
                 series_percentage: series_percentage} ORDER BY series_num) AS data
    FROM company_doughnut GROUP BY ALL
)
SELECT channel, province, city, company, company_total,
       map(list(sku || '_percent' ORDER BY sku), list(sku_percentage ORDER BY sku)) AS sku_percent,
       list({sku: sku, sku_total: sku_total, sku_percentage: sku_percentage,
             base_color: base_color, data: data} ORDER BY sku) AS sku_level
FROM families GROUP BY ALL
