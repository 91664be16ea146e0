-- uses: all_sales
-- What every batch of the four stored tables holds, by section.
SELECT 'sales_' || channel AS table_name, system_date AS batch_date,
       strftime(invoice_date, '%Y-%m') AS section, count(*) AS row_count,
       min(invoice_date) AS first_invoice, max(invoice_date) AS last_invoice,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM all_sales GROUP BY ALL
UNION ALL
SELECT 'customer_master', updated_date, channel, count(*), NULL, NULL, NULL
FROM customer_master GROUP BY updated_date, channel
UNION ALL
SELECT 'chart_doc', process_date, concat_ws('/', doc_target, category, dt_range) AS section,
       count(*), NULL, NULL, NULL
FROM chart_doc GROUP BY process_date, section
