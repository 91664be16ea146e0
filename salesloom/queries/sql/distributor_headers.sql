-- uses: distributor_sheet_rows
-- Each block's bounds, series and two header rows.
WITH neighbours AS (
    SELECT *, lag(cells) OVER w AS above, lead(cells) OVER w AS below,
           lead(row_no) OVER w AS sub_header_row
    FROM distributor_sheet_rows
    WINDOW w AS (PARTITION BY file_id ORDER BY row_no)
), starts AS (
    SELECT *, lead(row_no) OVER (PARTITION BY file_id ORDER BY row_no) AS next_start
    FROM neighbours WHERE list_contains(cells, 'Invoice Date')
), blocks AS (
    SELECT file_id, row_no AS start_row, sub_header_row, cells AS header,
           (SELECT min(r.row_no) FROM distributor_sheet_rows r
            WHERE r.file_id = s.file_id AND r.row_no > s.row_no AND list_contains(r.cells, 'Total')
              AND (s.next_start IS NULL OR r.row_no < s.next_start)) AS end_row,
           nullif(regexp_extract(list_any_value(above), '[0-9]'), '') AS series_num,
           list_position(cells, 'Invoice Date') AS date_col,
           list_position(below, 'Distribution Center') AS center_col,
           coalesce([i FOR i IN range(1, len(below) + 1) IF below[i] = 'Sales Qty'], []) AS qty_cols
    FROM starts s
)
SELECT *, end_row IS NOT NULL AND series_num IS NOT NULL AND center_col IS NOT NULL
          AND len(qty_cols) > 0 AS usable
FROM blocks
