-- uses: uploaded_lines, current_buyers
-- The rows that the loads of both channels append.
SELECT l.channel, sku, series_num, l.customer_id, l.customer_name, invoice_date, qty_mc, qty_packs,
       amount, amount_million, coalesce(city, 'CITY NA') AS city, province, shop_type,
       if(l.channel = 'direct', customer_address, NULL) AS customer_address,
       latitude, longitude, year(invoice_date)::INTEGER AS invoice_year,
       month(invoice_date)::INTEGER AS invoice_month, week(invoice_date)::INTEGER AS iso_week,
       DATE '2021-03-26' AS system_date
FROM uploaded_lines l LEFT JOIN (SELECT * FROM current_buyers WHERE wins) m
  ON m.channel = l.channel AND m.buyer = if(l.channel = 'direct', l.customer_id, l.customer_name)
WHERE NOT quarantined AND NOT repeated
