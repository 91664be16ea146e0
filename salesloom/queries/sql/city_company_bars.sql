-- uses: product_palette
-- The revenue of every product for each company in each of its cities.
SELECT channel, city, company, product, @sum(amount_million)::DOUBLE AS amount_million,
       color, product_order
FROM (SELECT DISTINCT channel, city, company FROM chart_lines)
JOIN product_palette USING (channel)
LEFT JOIN chart_lines USING (channel, city, company, product)
GROUP BY ALL
