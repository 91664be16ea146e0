-- uses: distributor_pairs
-- The readable pairs of the distributor reports that are not both zero.
SELECT file_id, row_no, col_no, invoice_date, distribution_center, heading AS sku, series_num,
       @number_or_zero(qty_text) AS qty_packs, @number_or_zero(amount_text) AS amount
FROM distributor_pairs
WHERE abs(qty_packs) + abs(amount) > 0
