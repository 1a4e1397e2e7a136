-- uses: gt_audit_run
SELECT count(*) AS total_gts,
       count(*) FILTER (audit_result = 'OK') AS matching,
       total_gts - matching AS issues,
       count(*) FILTER (NOT in_sheet) AS missing_in_sheet,
       count(*) FILTER (NOT in_mml) AS missing_in_mml,
       count(*) FILTER (NOT in_log) AS missing_in_log,
       count(*) FILTER ('Node name mismatch' IN audit_result) AS node_mismatch
FROM gt_audit_run
