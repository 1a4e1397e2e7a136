-- uses: free_rows
SELECT kind, count(row_no) AS total_rows,
       count(*) FILTER (if(kind = 'GT', status ILIKE 'defined', status NOT ILIKE 'not defined'))
           AS defined_rows,
       (SELECT count(*) FROM free_rows WHERE free_rows.kind = kinds.kind) AS free_rows
FROM (SELECT unnest(['2-PC', '3-PC', 'GT']) AS kind) AS kinds
LEFT JOIN audit_sheet_split USING (kind)
GROUP BY kind
