WITH dates AS (
    SELECT mnp_date, lag(mnp_date) OVER (ORDER BY mnp_date) AS prev_date
    FROM (SELECT DISTINCT mnp_date FROM mnp_details)
), pairs AS (
    SELECT dates.mnp_date, msisdn, prev_date,
           max(nprefix) FILTER (details.mnp_date = prev_date) AS old_code,
           max(nprefix) FILTER (details.mnp_date = dates.mnp_date) AS new_code
    FROM dates JOIN mnp_details AS details ON details.mnp_date BETWEEN prev_date AND dates.mnp_date
    GROUP BY dates.mnp_date, msisdn, prev_date
)
SELECT mnp_date, msisdn, prev_date,
       CASE WHEN old_code IS NULL THEN 'added' WHEN new_code IS NULL THEN 'removed'
            ELSE 'changed' END AS event_type,
       old_code, new_code
FROM pairs
WHERE old_code IS DISTINCT FROM new_code
