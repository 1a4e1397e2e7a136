-- uses: ipw_reconciliation
WITH runs AS (
    SELECT process_date AS run, lag(process_date) OVER (ORDER BY process_date) AS prev_run
    FROM (SELECT DISTINCT process_date FROM ipw_records)
), pairs AS (
    SELECT run, msisdn,
           coalesce(max(status) FILTER (process_date = prev_run), 'ABSENT') AS old_status,
           coalesce(max(status) FILTER (process_date = run), 'ABSENT') AS new_status
    FROM runs JOIN ipw_reconciliation ON process_date BETWEEN prev_run AND run
    GROUP BY run, msisdn
)
SELECT run AS process_date, old_status, new_status, count(*) AS numbers FROM pairs GROUP BY ALL
