-- uses: audit_sheet_split
FROM audit_sheet_split
WHERE status ILIKE 'not defined'
  AND (kind <> 'GT' OR node ILIKE '%free to use%' OR remark ILIKE '%free to use%')
