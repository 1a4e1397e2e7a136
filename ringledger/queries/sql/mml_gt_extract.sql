WITH commands AS (
    SELECT file_name, line_no, regexp_extract(
        line_text, '(?s)(ADD SCCPGT:GTNM="([^"]*)".*?ADDR=K''([^,]*),.*?GTGNM="([^"]*)")',
        ['command', 'node', 'gt', 'gtgnm']) AS parts
    FROM mml_lines
), titles AS (
    SELECT file_name, line_no,
           trim(parts.gt, e' \t\r\n') AS gt,
           trim(parts.node, e' \t\r\n') AS node,
           trim(parts.gtgnm, e' \t\r\n') AS gtgnm,
           if(upper(node[2]) IN ('B', 'R'), '3-', '2-') AS network,
           try_cast('0x' || regexp_extract(parts.command, 'SPC="H''([[:xdigit:]]+)"', 1) AS BIGINT)
               AS spc_dec
    FROM commands
), definitions AS (
    SELECT file_name, parts.name AS gtgnm, try_cast('0x' || parts.opc AS BIGINT) AS grp_opc_dec
    FROM (SELECT *, regexp_extract(
              line_text, '(?s)ADD SCCPGTG:GTGNM="([^"]*)".*?OPC="H''([[:xdigit:]]+)"',
              ['name', 'opc']) AS parts
          FROM mml_lines)
    WHERE parts.opc <> ''
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_name, parts.name)
)
SELECT file_name, line_no, gt, node, gtgnm, network || 'PC' AS pc_type,
       spc_dec, coalesce(network || nullif(spc_dec, 0), '') AS spc_as_pc,
       grp_opc_dec, coalesce(network || nullif(grp_opc_dec, 0), '') AS grp_opc_as_pc
FROM titles LEFT JOIN definitions USING (file_name, gtgnm)
WHERE regexp_full_match(gt, '201179[0-9]{6}')
