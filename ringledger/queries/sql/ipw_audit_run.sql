-- uses: ipw_ingest, classified
WITH numbers AS (
    SELECT msisdn, CASE WHEN count(*) < 3 THEN 'MISSING'
                        WHEN min(pattern) < max(pattern) THEN 'PATTERN_MISMATCH'
                        ELSE 'OK' END AS status
    FROM (SELECT msisdn, source_file, max(naptrtxt) AS pattern FROM ipw_ingest GROUP BY ALL)
    GROUP BY msisdn
)
SELECT DATE '2026-01-03' AS process_date,
       (SELECT count(*) FROM numbers WHERE status = 'OK') AS ok_count,
       (SELECT count(*) FROM numbers WHERE status = 'MISSING') AS missing_count,
       (SELECT count(*) FROM numbers WHERE status = 'PATTERN_MISMATCH') AS mismatch_count,
       (SELECT count(*) FROM numbers) AS total_count,
       count(*) AS total_volte,
       count(*) FILTER (udc_issue = '-' AND status = 'OK') AS healthy_volte,
       count(*) - count(status) AS volte_not_in_ipw
FROM classified LEFT JOIN numbers USING (msisdn)
WHERE volte AND cdrtime = DATE '2026-01-03'
