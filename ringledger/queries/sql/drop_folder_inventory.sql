-- uses: drop_files
SELECT *,
       CASE WHEN file_kind = 'OTHER' THEN 'ignore'
            WHEN file_kind = 'UDC' THEN if(file_name LIKE '%20260104%', 'load', 'other_day')
            WHEN file_date IS NULL THEN 'no_date'
            WHEN size_bytes < 100 THEN 'too_small'
            WHEN file_date IN (SELECT mnp_date FROM mnp_details) THEN 'already_stored'
            ELSE 'load' END AS decision
FROM drop_files
