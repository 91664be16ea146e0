-- uses: distributor_headers
-- Every quantity and amount cell in the bodies of the usable blocks, as text.
WITH body AS (
    SELECT *, last_value(cells[date_col] IGNORE NULLS)
                  OVER (PARTITION BY file_id, start_row ORDER BY row_no) AS date_text
    FROM distributor_sheet_rows JOIN distributor_headers USING (file_id)
    WHERE usable AND row_no > sub_header_row AND row_no < end_row
)
SELECT file_id, end_row, row_no, c::INTEGER AS col_no, @date(date_text[:10]) AS invoice_date,
       cells[center_col] AS distribution_center, header[c] AS heading, series_num,
       cells[c] AS qty_text, cells[c + 1] AS amount_text
FROM (SELECT *, unnest(qty_cols) AS c FROM body)
