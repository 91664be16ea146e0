-- uses: all_sales
-- Monthly totals per buyer of the rows before the latest run, and whether that run had added any.
SELECT channel, customer_name, @month(invoice_date) AS month_start,
       count(*) FILTER (stays) AS line_count,
       coalesce(sum(qty_mc) FILTER (stays), 0)::DECIMAL(28, 6) AS qty_mc,
       coalesce(sum(amount_million) FILTER (stays), 0)::DECIMAL(28, 8) AS amount_million,
       if(bool_and(stays), 'kept', 'updated') AS merge_action
FROM (SELECT *, system_date < max(system_date) OVER () AS stays FROM all_sales)
GROUP BY ALL
HAVING bool_or(stays)
