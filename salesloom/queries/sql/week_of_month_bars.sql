-- Each centre's products in the weeks of a month that had sales.
WITH cells AS (
    SELECT @strip(customer_name) AS center, @month(invoice_date) AS month_start,
           @week(invoice_date) AS monday,
           @strip(title) || '; Series ' || @strip(series_num) AS product, sum(amount) AS amount
    FROM (SELECT *, @title(sku) AS title FROM sales_distributor) GROUP BY ALL
)
SELECT center, month_start, ((monday - @week(month_start)) // 7 + 1)::INTEGER AS week_of_month,
       product, greatest(monday, month_start) AS beg_date,
       least(monday + 6, last_day(month_start)) AS end_date,
       coalesce(amount, 0)::DECIMAL(28, 2) AS amount
FROM (SELECT DISTINCT center, month_start, monday FROM cells WHERE amount <> 0)
JOIN (SELECT DISTINCT center, month_start, product FROM cells) USING (center, month_start)
LEFT JOIN cells USING (center, month_start, monday, product)
