-- uses: product_palette
-- The revenue of every product for each company.
SELECT channel, company, product, @sum(amount_million)::DOUBLE AS amount_million,
       color, product_order
FROM (SELECT DISTINCT channel, company FROM chart_lines)
JOIN product_palette USING (channel)
LEFT JOIN chart_lines USING (channel, company, product)
GROUP BY ALL
