-- uses: latest_day
WITH held AS (
    SELECT msisdn, source_file AS node, max(coalesce(naptrtxt, '')) AS current_pattern
    FROM ipw_records
    WHERE process_date = (SELECT max(process_date) FROM ipw_records)
      AND source_file IN ('SIPW', 'KIPW', 'YIPW') AND msisdn <> ''
    GROUP BY ALL
), majority AS (
    SELECT msisdn, nullif(current_pattern, '') AS target_pattern
    FROM held
    GROUP BY msisdn, current_pattern
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY msisdn)
), wanted AS (
    SELECT DISTINCT msisdn, unnest(['SIPW', 'KIPW', 'YIPW']) AS node
    FROM latest_day WHERE volte AND msisdn <> ''
)
SELECT msisdn, node,
       CASE WHEN target_pattern IS NULL THEN 'review'
            WHEN current_pattern IS NULL THEN 'add' ELSE 'replace' END AS action,
       current_pattern, target_pattern
FROM wanted LEFT JOIN held USING (msisdn, node) LEFT JOIN majority USING (msisdn)
WHERE (current_pattern = target_pattern) IS NOT TRUE
UNION ALL
SELECT msisdn, node, 'remove', current_pattern, NULL
FROM held ANTI JOIN wanted USING (msisdn)
WHERE msisdn LIKE '201%'
