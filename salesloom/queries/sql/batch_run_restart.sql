-- uses: customer_master_refresh, loaded_sales
-- Every batch of the three loaded tables after one whole run.
WITH stored AS (
    SELECT 'customer_master' AS table_name, updated_date AS batch_date, customer_name,
           NULL AS amount
    FROM customer_master
    UNION ALL
    SELECT 'customer_master', updated_date, customer_name, NULL FROM customer_master_refresh
    UNION ALL SELECT 'sales_' || channel, system_date, customer_name, amount FROM all_sales
    UNION ALL SELECT 'sales_' || channel, system_date, customer_name, amount FROM loaded_sales
)
SELECT table_name, batch_date, count(*) AS row_count, count(DISTINCT customer_name) AS names,
       sum(amount)::DECIMAL(28, 2) AS amount
FROM stored GROUP BY table_name, batch_date
