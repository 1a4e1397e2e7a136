WITH cells AS (
    SELECT row_no, trim(coalesce(COLUMNS(* EXCLUDE (row_no)), ''), e' \t\r\n') FROM audit_sheet
)
SELECT row_no, '2-PC' AS kind, pc2 AS code, pc2_status AS status, '' AS node, '' AS remark
FROM cells WHERE pc2 <> ''
UNION ALL
SELECT row_no, '3-PC', pc3, pc3_status, '', '' FROM cells WHERE pc3 <> ''
UNION ALL
SELECT row_no, 'GT', ltrim(split_part(gt, '.', 1), '0') AS code, gt_status, gt_node, gt_comment
FROM cells WHERE regexp_full_match(gt, '\d+(\.\d+)?') AND code <> ''
