-- uses: drop_files
SELECT drop_files.*, block_no,
       unnest(string_split(body, e'\n')) AS line,
       generate_subscripts(string_split(body, e'\n'), 1) AS line_no
FROM ldif_blocks JOIN drop_files USING (file_name)
