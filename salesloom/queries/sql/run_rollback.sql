-- uses: stored_history_import
-- Each section's rows from before the latest load of sales, and from that date on.
SELECT table_name, section,
       sum(if(stays, row_count, 0))::BIGINT AS kept,
       sum(if(stays, 0, row_count))::BIGINT AS withdrawn,
       max(batch_date) FILTER (stays) AS latest_batch,
       sum(amount * stays::INTEGER)::DECIMAL(28, 2) AS kept_amount,
       sum(amount * (NOT stays)::INTEGER)::DECIMAL(28, 2) AS withdrawn_amount
FROM (SELECT *, coalesce(batch_date < (SELECT max(system_date) FROM all_sales), true) AS stays
      FROM stored_history_import)
GROUP BY ALL
