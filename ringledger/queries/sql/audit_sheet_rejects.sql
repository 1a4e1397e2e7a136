-- uses: audit_sheet_split
SELECT row_no, gt
FROM audit_sheet
WHERE trim(gt, e' \t\r\n') <> ''
  AND row_no NOT IN (SELECT row_no FROM audit_sheet_split WHERE kind = 'GT')
