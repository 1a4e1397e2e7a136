-- Each code's requests are replayed one by one.
-- uses: free_rows
WITH RECURSIVE requests AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY kind, code ORDER BY requested_at, request_id) AS step,
           [kind, code] IN (SELECT [kind, code] FROM audit_sheet_split) AS known,
           [kind, code] IN (SELECT [kind, code] FROM free_rows) AS free
    FROM (SELECT DISTINCT * FROM reservation_log)
), holds (kind, code, step, holder) AS (
    SELECT kind, code, step, NULL::BIGINT FROM requests WHERE step = 1
    UNION ALL
    SELECT kind, code, step + 1,
           CASE WHEN request_type = 'undo' THEN NULL
                WHEN request_type = 'reserve' AND free AND assigned_name <> ''
                    THEN coalesce(holder, request_id)
                ELSE holder END
    FROM holds JOIN requests USING (kind, code, step)
), judged AS (
    SELECT *, CASE WHEN request_type = 'undo' THEN if(holder IS NULL, 'not_held', 'released')
                   WHEN request_type <> 'reserve' THEN 'unknown_request'
                   WHEN NOT known THEN 'unknown_code'
                   WHEN NOT free THEN 'not_free'
                   WHEN holder IS NOT NULL THEN 'already_held'
                   WHEN assigned_name <> '' THEN 'reserved'
                   ELSE 'no_name' END AS outcome
    FROM requests JOIN holds USING (kind, code, step)
)
SELECT request_id, requested_at, request_type, kind, code,
       outcome IN ('reserved', 'released') AS succeeded, outcome, holder AS holder_request_id
FROM judged
