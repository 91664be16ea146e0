-- uses: all_sales
-- Monthly totals per buyer from all rows at once, and what the newest batch did to each.
SELECT channel, customer_name, @month(invoice_date) AS month_start, count(*) AS line_count,
       coalesce(sum(qty_mc), 0)::DECIMAL(28, 6) AS qty_mc,
       coalesce(sum(amount_million), 0)::DECIMAL(28, 8) AS amount_million,
       CASE WHEN bool_and(is_newest) THEN 'inserted' WHEN bool_or(is_newest) THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM (
    SELECT *, system_date = max(system_date) OVER (PARTITION BY channel) AS is_newest FROM all_sales
)
GROUP BY ALL
