WITH chosen AS (
    SELECT right(file_name, 8)[:4] AS source_file, min(file_name) AS file_name
    FROM ipw_lines
    WHERE right(file_name, 8) IN ('SIPW.txt', 'KIPW.txt', 'YIPW.txt')
    GROUP BY 1
), body AS (
    SELECT source_file, string_split(line_text, e'\t') AS fields
    FROM ipw_lines JOIN chosen USING (file_name)
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1
)
SELECT DATE '2026-01-03' AS process_date, fields[1] AS msisdn, fields[2] AS naptrtxt, source_file
FROM body
WHERE len(fields) = 2 AND fields[1] <> 'enumDn'
  AND NOT list_has_any(fields, [
      '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>',
      '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'])
