-- uses: direct_report_lines, distributor_report_lines
-- Printed totals beside the sums of the lines above them.
WITH totals AS (
    SELECT 'direct' AS channel, file_id, NULL AS start_row, row_no AS total_row, cells,
           unnest(named[4:]) AS c
    FROM direct_sheet_rows JOIN direct_headers USING (file_id) WHERE is_last
    UNION ALL
    SELECT 'distributor', file_id, start_row, end_row, cells, unnest(qty_cols)
    FROM distributor_sheet_rows JOIN distributor_headers USING (file_id)
    WHERE usable AND row_no = end_row
), lines AS (
    SELECT * FROM direct_report_lines UNION ALL BY NAME SELECT * FROM distributor_report_lines
), compared AS (
    SELECT t.file_id, total_row, c::INTEGER AS col_no, channel,
           @number_or_zero(cells[c]) AS printed_qty,
           @number_or_zero(cells[c + 1]) AS printed_amount,
           coalesce(sum(qty_packs), 0)::DECIMAL(28, 2) AS parsed_qty,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS parsed_amount
    FROM totals t LEFT JOIN lines l
      ON l.file_id = t.file_id AND l.col_no = c AND l.row_no < total_row
     AND (start_row IS NULL OR l.row_no > start_row)
    GROUP BY ALL
)
SELECT *, coalesce(printed_qty = parsed_qty AND printed_amount = parsed_amount, false) AS balanced
FROM compared
