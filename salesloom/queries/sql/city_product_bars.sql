-- uses: product_palette
-- The revenue of every product for each city.
SELECT channel, city, product, @sum(amount_million)::DOUBLE AS amount_million,
       color, product_order
FROM (SELECT DISTINCT channel, city FROM chart_lines)
JOIN product_palette USING (channel)
LEFT JOIN chart_lines USING (channel, city, product)
GROUP BY ALL
