-- uses: all_sales
-- The stored custom ranges that later loads added sales to.
SELECT doc_target, category, from_date, to_date, process_date, count(*) AS missed_lines,
       coalesce(sum(amount_million), 0)::DECIMAL(28, 8) AS missed_million,
       max(system_date) AS newest_batch
FROM (
    SELECT doc_target, category, from_date, to_date, max(process_date) AS process_date,
           @date(from_date) AS first_day, @date(to_date) AS last_day
    FROM chart_doc WHERE dt_range = 'custom_date' GROUP BY ALL
)
JOIN all_sales ON channel = category
WHERE invoice_date BETWEEN first_day AND last_day AND system_date > process_date
  AND customer_name <> 'Rantaira Pusatama, PT'
GROUP BY ALL
