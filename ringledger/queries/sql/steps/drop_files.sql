SELECT file_name,
       CASE WHEN NOT (file_name LIKE '%.ldif' OR file_name LIKE '%.ldif.gz') THEN 'OTHER'
            WHEN file_name[:4] = 'MNP_' THEN 'MNP'
            WHEN upper(file_name[:4]) IN ('MNP_', 'MNP.') THEN 'OTHER'
            ELSE 'UDC' END AS file_kind,
       try_strptime(regexp_extract(file_name, '[0-9]{8}'), '%Y%m%d')::DATE AS file_date,
       sum(strlen(body) + 2)::BIGINT AS size_bytes
FROM ldif_blocks
GROUP BY file_name
