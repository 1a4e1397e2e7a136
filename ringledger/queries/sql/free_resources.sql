-- uses: reservation_stream
SELECT kind, code, min(row_no) AS row_no
FROM free_rows ANTI JOIN reservation_stream USING (kind, code)
GROUP BY ALL
