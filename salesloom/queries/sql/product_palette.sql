-- uses: chart_lines
-- The stack, colours and order of each product.
WITH families AS (
    SELECT channel, sku, list_position(['Starter Deck', 'Booster A', 'Booster B'], sku) AS main,
           row_number() OVER (PARTITION BY channel, main ORDER BY sku) AS other
    FROM (SELECT DISTINCT channel, sku FROM chart_lines)
), products AS (
    SELECT channel, sku, series_num, product, coalesce(main, 3 + other)::INTEGER AS stack,
           coalesce(
               ['#0068bd', '#101214', '#fa0729'][main],
               ['#00bd33', '#c5704b', '#bd009c', '#8b4513', '#8b8113'][(other - 1) % 5 + 1]
           ) AS base_color,
           row_number() OVER (
               PARTITION BY channel, sku ORDER BY length(series_num), series_num) - 1 AS n,
           if(count(*) OVER (PARTITION BY channel, sku) >= 5, 30, 50) AS step
    FROM (SELECT DISTINCT channel, sku, series_num, product FROM chart_lines)
    JOIN families USING (channel, sku)
)
SELECT channel, sku, series_num, product, stack, base_color,
       @lighten(base_color; n * step) AS color,
       (row_number() OVER (PARTITION BY channel ORDER BY stack, n))::INTEGER AS product_order
FROM products
