-- uses: free_rows
SELECT kind, code, request_id, assigned_name, remark, requested_by
FROM reservation_log AS reserve
SEMI JOIN free_rows USING (kind, code)
WHERE request_type = 'reserve' AND assigned_name <> '' AND NOT EXISTS (
    FROM reservation_log AS undo
    WHERE undo.request_type = 'undo' AND undo.kind = reserve.kind AND undo.code = reserve.code
      AND (undo.requested_at, undo.request_id) > (reserve.requested_at, reserve.request_id))
QUALIFY row_number() OVER (PARTITION BY kind, code ORDER BY requested_at, request_id) = 1
