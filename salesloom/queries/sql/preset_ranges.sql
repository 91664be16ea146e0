-- uses: all_sales
-- The first day of each channel's preset ranges.
SELECT channel, unnest(['6_month', '3_month', '1_month']) AS dt_range, latest_date,
       latest_date - unnest([183, 92, 31]) AS cutoff
FROM (SELECT channel, max(invoice_date) AS latest_date FROM all_sales GROUP BY channel)
