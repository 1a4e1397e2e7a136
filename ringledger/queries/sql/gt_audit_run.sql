-- uses: audit_sheet_split, mml_gt_extract, log_gt_routes
WITH sheet AS (
    SELECT DISTINCT ON (code) code AS gt, * FROM audit_sheet_split WHERE kind = 'GT' ORDER BY row_no
), mml AS (
    SELECT DISTINCT ON (gt) * FROM mml_gt_extract ORDER BY file_name, line_no
), logs AS (
    SELECT DISTINCT ON (gt) * FROM log_gt_routes ORDER BY file_name, pc
)
SELECT gt,
       sheet.node IS NOT NULL AS in_sheet,
       mml.node IS NOT NULL AS in_mml,
       logs.node IS NOT NULL AS in_log,
       coalesce(sheet.node, '') AS sheet_node,
       coalesce(sheet.status, '') AS sheet_status,
       coalesce(sheet.remark, '') AS sheet_comment,
       coalesce(mml.node, '') AS mml_node,
       coalesce(logs.node, '') AS log_node,
       coalesce(logs.pc, '') AS log_pc,
       coalesce(nullif(concat_ws('; ',
           if(in_sheet, NULL, 'Missing in Audit CSV'),
           if(in_mml, NULL, 'Missing in Huawei'),
           if(in_log, NULL, 'Missing in Ericsson'),
           if(list_unique([nullif(upper(name), '')
                           FOR name IN [sheet.node, mml.node, logs.node]]) > 1,
              'Node name mismatch', NULL)), ''), 'OK') AS audit_result
FROM sheet FULL JOIN mml USING (gt) FULL JOIN logs USING (gt)
