-- uses: cnacld_extract
SELECT file_name, count(line_no) AS entries, count(DISTINCT pfx) AS prefixes,
       count(DISTINCT rsname) AS routes
FROM (SELECT DISTINCT file_name FROM mml_lines) LEFT JOIN cnacld_extract USING (file_name)
GROUP BY file_name
