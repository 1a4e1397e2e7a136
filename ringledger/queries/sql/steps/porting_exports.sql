-- The records of every dated porting export of at least 100 bytes.
-- uses: ldif_lines
WITH lines AS (
    SELECT *, if(line LIKE '%::%', '::', ':') AS mark,
           count(*) FILTER (trim(line, e'\r') = '')
               OVER (PARTITION BY file_name, block_no ORDER BY line_no) AS part
    FROM ldif_lines
    WHERE file_kind = 'MNP' AND file_date IS NOT NULL AND size_bytes >= 100
), pairs AS (
    SELECT *, trim(split_part(line, mark, 1), e' \t\r') AS name,
           rtrim(trim(substr(line, strpos(line, mark) + length(mark)), e' \t\r'),
                 if(mark = '::', '=', '')) AS text
    FROM lines
    WHERE line NOT LIKE '#%' AND line LIKE '%:%'
)
SELECT file_date AS mnp_date,
       arg_max(text, line_no) FILTER (name = 'MSISDN') AS msisdn,
       left(msisdn, 4) AS prefix,
       arg_max(text, line_no) FILTER (name = 'NPREFIX') AS nprefix,
       coalesce(arg_max(text, line_no) FILTER (name = 'SUBSTYPE'), '') AS substype,
       file_name AS source_file
FROM pairs
GROUP BY file_name, file_date, block_no, part
HAVING length(msisdn) >= 4 AND nprefix <> ''
