-- uses: direct_headers
-- Every quantity and amount cell in the bodies of the direct reports, as text.
WITH body AS (
    SELECT *, last_value(cells[named[1]] IGNORE NULLS)
                  OVER (PARTITION BY file_id ORDER BY n) AS date_text
    FROM direct_sheet_rows JOIN direct_headers USING (file_id)
    WHERE n > header_n + 1 AND NOT is_last AND cells[named[2]] IS DISTINCT FROM 'Total'
)
SELECT file_id, row_no, c::INTEGER AS col_no, @date(date_text[:10]) AS invoice_date,
       cells[named[2]] AS customer_id, cells[named[3]] AS customer_name,
       header[c] AS heading, cells[c] AS qty_text, cells[c + 1] AS amount_text
FROM (SELECT *, unnest(named[4:]) AS c FROM body)
