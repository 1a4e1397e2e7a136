SELECT process_date, coalesce(source_file, '') AS source_file, coalesce(msisdn, '') AS msisdn,
       coalesce(max(naptrtxt), '') AS naptrtxt
FROM ipw_records
GROUP BY 1, 2, 3
