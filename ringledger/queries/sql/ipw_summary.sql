-- uses: ipw_reconciliation
SELECT process_date,
       count(*) FILTER (node = 'SIPW') AS sipw_rows,
       count(*) FILTER (node = 'KIPW') AS kipw_rows,
       count(*) FILTER (node = 'YIPW') AS yipw_rows,
       count(node) - sipw_rows - kipw_rows - yipw_rows AS other_rows,
       count(*) FILTER (status = 'OK') AS ok_count,
       count(*) FILTER (status = 'MISSING') AS missing_count,
       count(*) FILTER (status = 'PATTERN_MISMATCH') AS mismatch_count,
       count(status) AS total_count
FROM (SELECT process_date, coalesce(source_file, '') AS node FROM ipw_records
      UNION ALL BY NAME
      SELECT process_date, status FROM ipw_reconciliation)
GROUP BY process_date
