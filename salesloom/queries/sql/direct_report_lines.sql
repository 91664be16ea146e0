-- uses: direct_pairs
-- The pairs of the direct reports that hold two numbers.
SELECT file_id, row_no, col_no, invoice_date, customer_id, customer_name, heading AS sku_type,
       @number(qty_text) AS qty_packs, @number(amount_text) AS amount
FROM direct_pairs
WHERE qty_packs IS NOT NULL AND amount IS NOT NULL
