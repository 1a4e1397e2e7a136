-- The values of the uploaded lists.
SELECT DISTINCT list_name, trim(line_text, e' \t\r\n') AS msisdn
FROM lookup_lines
WHERE trim(line_text, e' \t\r\n') <> ''
