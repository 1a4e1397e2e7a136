-- uses: kept_values
SELECT file_name, block_no, part,
       nullif(regexp_extract(max(kept) FILTER (name = 'dn'),
                             '[mM][sS][cC][iI][dD]=([^,]+)', 1), '') AS mscid,
       count(*)::INT AS attr_count,
       max(kept) FILTER (name = 'MSISDN') AS msisdn,
       max(kept) FILTER (name = 'TICK') AS tick,
       max(kept) FILTER (name = 'EpsIndMappingContextId') AS apn_mapping
FROM kept_values
GROUP BY file_name, block_no, part
HAVING bool_or(name = 'dn')
