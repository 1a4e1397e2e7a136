-- uses: ipw_sync
WITH numbers AS (
    SELECT process_date, msisdn, map_from_entries(list((source_file, naptrtxt))) AS patterns
    FROM ipw_sync
    WHERE msisdn <> ''
    GROUP BY ALL
), gaps AS (
    SELECT *, [node FOR node IN ['SIPW', 'KIPW', 'YIPW'] IF patterns[node] IS NULL] AS lacking
    FROM numbers
)
SELECT process_date, msisdn,
       'SIPW' NOT IN lacking AS in_sipw,
       'KIPW' NOT IN lacking AS in_kipw,
       'YIPW' NOT IN lacking AS in_yipw,
       coalesce(patterns['SIPW'], '') AS sipw_pattern,
       coalesce(patterns['KIPW'], '') AS kipw_pattern,
       coalesce(patterns['YIPW'], '') AS yipw_pattern,
       CASE WHEN len(lacking) > 0 THEN 'MISSING'
            WHEN list_unique([sipw_pattern, kipw_pattern, yipw_pattern]) > 1 THEN 'PATTERN_MISMATCH'
            ELSE 'OK' END AS status,
       CASE len(lacking) WHEN 0 THEN '' WHEN 3 THEN 'Missing from all 3'
            ELSE 'Missing from ' || array_to_string(lacking, ', ') END AS missing_from
FROM gaps
