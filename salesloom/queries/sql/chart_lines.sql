-- uses: all_sales
-- The charted sales with cleaned labels.
WITH cut AS (
    SELECT *, split_part(customer_name, if(channel = 'direct', '(', '-('), 1) AS name,
           split_part(coalesce(city, 'City Na'), ',', 1) AS town
    FROM all_sales WHERE customer_name <> 'Rantaira Pusatama, PT'
), titled AS (
    SELECT * REPLACE (@title(town) AS town, @title(province) AS province, @title(sku) AS sku)
    FROM cut
)
SELECT channel, invoice_date, @strip(name) AS company,
       coalesce(nullif(@strip(province), 'Nan'), 'Unknown') AS province, @strip(town) AS city,
       @strip(sku) AS sku, @strip(series_num) AS series_num,
       @strip(sku) || '; Series ' || @strip(series_num) AS product, qty_mc, amount_million,
       if(isnan(longitude), NULL, longitude) AS longitude,
       if(isnan(latitude), NULL, latitude) AS latitude
FROM titled
