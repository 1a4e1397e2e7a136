-- uses: audit_sheet_split, cnacld_extract
WITH cells AS (
    SELECT kind AS origin, '' AS file_name, row_no AS item_no, code AS item,
           unnest([code, status, node, remark]) AS cell
    FROM audit_sheet_split
    UNION ALL
    SELECT 'CNACLD', file_name, line_no, pfx, unnest([pfx, rsname]) FROM cnacld_extract
)
SELECT DISTINCT term, origin, file_name, item_no, item
FROM cells
JOIN (SELECT unnest(['stp', 'FREE TO', 'rs_ka', 'SÜD', '2.1']) AS term)
  ON lower(term) IN lower(cell)
