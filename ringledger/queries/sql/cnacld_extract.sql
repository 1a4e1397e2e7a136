WITH lines AS (
    SELECT file_name, line_no, trim(line_text, e' \t\r\n') AS text,
           CASE WHEN regexp_matches(text, '\*\s*MOC\s*=\s*CNACLD\s*\*') THEN 'own header'
                WHEN regexp_matches(text, '\*\s*MOC\s*=') THEN 'other header'
                WHEN text LIKE 'ADD CNACLD%' THEN 'command' END AS role
    FROM mml_lines
), opened AS (
    FROM lines
    QUALIFY bool_or(role <> 'other header') OVER (PARTITION BY file_name ORDER BY line_no)
), block AS (
    FROM opened
    QUALIFY bool_and(role <> 'other header') OVER (PARTITION BY file_name ORDER BY line_no)
)
SELECT file_name, line_no, trim(dialled, e' \t\r\n') AS pfx, trim(route, e' \t\r\n') AS rsname
FROM (SELECT *, regexp_extract(text, 'PFX=([^,]+)', 1) AS dialled,
             regexp_extract(text, 'RSNAME="([^"]+)"', 1) AS route
      FROM block)
WHERE role = 'command' AND dialled <> '' AND route <> ''
