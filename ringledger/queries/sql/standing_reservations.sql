-- uses: reservation_stream
SELECT kind, code, row_no, request_id, requested_at, assigned_name, holder.remark, requested_by,
       status AS previous_status, node AS previous_node, free_rows.remark AS previous_remark
FROM reservation_stream AS holder
JOIN (SELECT DISTINCT request_id, requested_at FROM reservation_log) USING (request_id)
JOIN free_rows USING (kind, code)
QUALIFY row_no = min(row_no) OVER (PARTITION BY kind, code)
