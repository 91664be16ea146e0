-- uses: all_sales
-- What a reader sees at each stage: all batches but the unfinished ones, counted from the newest.
SELECT channel, stage, @month(invoice_date) AS month_start, count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount, max(system_date) AS newest_batch
FROM (SELECT *, dense_rank() OVER (PARTITION BY channel ORDER BY system_date DESC) AS age
      FROM all_sales)
JOIN (VALUES ('crashed', [1, 2]), ('overlapped', [2]), ('finished', []), ('resent', []))
    AS stages(stage, unfinished) ON NOT list_contains(unfinished, age)
GROUP BY ALL
