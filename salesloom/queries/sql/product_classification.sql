-- uses: direct_report_lines
-- Family, series, carton size and volume of each product heading.
SELECT sku_type,
       CASE WHEN contains(upper(sku_type), ' A') THEN 'BOOSTER A'
            WHEN contains(upper(sku_type), ' B') THEN 'BOOSTER B'
            WHEN contains(upper(sku_type), 'STARTER') THEN 'STARTER DECK'
            ELSE sku_type END AS sku,
       coalesce(nullif(regexp_extract(sku_type, '[0-9]'), ''), '1') AS series_num,
       if(sku = 'STARTER DECK', 120, 720) AS packs_per_carton,
       line_count, packs::DOUBLE / packs_per_carton AS qty_mc,
       amount::DOUBLE / 1e6 AS amount_million
FROM (
    SELECT sku_type, count(*) AS line_count, sum(qty_packs) AS packs, sum(amount) AS amount
    FROM direct_report_lines GROUP BY sku_type
)
