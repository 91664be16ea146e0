-- uses: product_classification, distributor_report_lines, all_sales
-- The lines of both channels, with what a load does with each.
WITH lines AS (
    SELECT 'direct' AS channel, l.*, sku, series_num
    FROM direct_report_lines l JOIN product_classification USING (sku_type)
    UNION ALL BY NAME
    SELECT 'distributor' AS channel, *, distribution_center AS customer_name
    FROM distributor_report_lines
), latest_batch AS (
    SELECT * FROM all_sales QUALIFY system_date = max(system_date) OVER (PARTITION BY channel)
), counted AS (
    SELECT *, (qty_packs * 100)::HUGEINT * 10000 AS millionths,
           if(sku = 'STARTER DECK', 120, 720) AS carton
    FROM lines
)
SELECT *, (@half_even(millionths; carton)::DECIMAL(24, 0) * 0.000001)::DECIMAL(18, 6) AS qty_mc,
       (amount::DECIMAL(24, 2) * 0.000001)::DECIMAL(18, 8) AS amount_million,
       invoice_date IS NULL OR customer_name IS NULL OR sku IS NULL AS quarantined,
       file_id > min(file_id) OVER (PARTITION BY channel, invoice_date, sku, amount, customer_name)
       OR EXISTS (
           SELECT 1 FROM latest_batch s
           WHERE s.channel = l.channel AND s.invoice_date = l.invoice_date AND s.sku = l.sku
             AND s.amount = l.amount AND s.customer_name = l.customer_name) AS repeated
FROM counted l
