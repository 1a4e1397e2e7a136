-- uses: free_rows, mml_gt_extract, log_gt_routes
SELECT pc,
       CASE WHEN pc NOT IN (SELECT code FROM audit_sheet_split WHERE kind <> 'GT') THEN 'not_listed'
            WHEN pc IN (SELECT code FROM free_rows WHERE kind <> 'GT') THEN 'listed_as_free'
       END AS finding,
       count(DISTINCT file_name) FILTER (origin = 'mml') AS mml_files,
       count(DISTINCT file_name) FILTER (origin = 'log') AS log_files,
       count(DISTINCT gt) AS titles
FROM (SELECT 'mml' AS origin, spc_as_pc AS pc, file_name, gt FROM mml_gt_extract
      UNION ALL
      SELECT 'log', pc, file_name, gt FROM log_gt_routes)
WHERE pc <> '' AND finding IS NOT NULL
GROUP BY 1, 2
