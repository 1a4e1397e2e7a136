-- uses: reservation_stream
SELECT *, NULL::BIGINT AS request_id
FROM audit_sheet_split ANTI JOIN reservation_stream USING (kind, code)
UNION ALL
SELECT row_no, kind, code,
       if(kind = 'GT', 'Reserved', 'Reserved/' || assigned_name),
       if(kind = 'GT', assigned_name, ''),
       if(kind = 'GT', coalesce(holder.remark, ''), ''),
       request_id
FROM audit_sheet_split JOIN reservation_stream AS holder USING (kind, code)
