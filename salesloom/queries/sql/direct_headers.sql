-- uses: direct_sheet_rows
-- Each direct report's header and the columns that it names.
SELECT file_id, n AS header_n, cells AS header,
       [i FOR i IN range(1, len(cells) + 1) IF cells[i] IS NOT NULL] AS named
FROM direct_sheet_rows
WHERE list_contains(cells, 'Date')
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY n) = 1
