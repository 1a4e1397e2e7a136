-- The "name: value" lines of the subscriber exports, numbered by entry within their block.
-- uses: ldif_lines
SELECT file_name, block_no, line_no,
       count(*) FILTER (text = '') OVER (PARTITION BY file_name, block_no ORDER BY line_no) AS part,
       trim(split_part(text, ':', 1), e' \t\r') AS name,
       trim(substr(text, strpos(text, ':') + 1), e' \t\r') AS raw_value
FROM (SELECT *, trim(line, e' \t\r') AS text FROM ldif_lines WHERE file_kind = 'UDC')
QUALIFY text NOT LIKE '#%' AND text LIKE '%:%'
