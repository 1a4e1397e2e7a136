-- uses: reservation_apply
WITH lists AS (
    SELECT *, 1 + row_number() OVER (PARTITION BY kind ORDER BY row_no) AS sheet_row
    FROM reservation_apply
)
FROM (SELECT sheet_row, code AS pc2, status AS pc2_status FROM lists WHERE kind = '2-PC')
FULL JOIN (SELECT sheet_row, code AS pc3, status AS pc3_status FROM lists WHERE kind = '3-PC')
    USING (sheet_row)
FULL JOIN (SELECT sheet_row, code AS gt, status AS gt_status, node AS gt_node, remark AS gt_comment
           FROM lists WHERE kind = 'GT')
    USING (sheet_row)
