-- One record per subscriber export and subscription; cdrtime is null for an undated file.
-- uses: subscriber_entries, udc_binary_decode
WITH usable AS (
    SELECT mscid, file_date AS cdrtime, file_name AS source_file, name, [block_no, part] AS place,
           if(attr IS NULL, nullif(kept, ''), decoded) AS cell
    FROM kept_values
    JOIN subscriber_entries USING (file_name, block_no, part)
    JOIN drop_files USING (file_name)
    LEFT JOIN udc_binary_decode ON attr = name AND raw_value = kept
    WHERE mscid IS NOT NULL AND cell IS NOT NULL
)
SELECT * EXCLUDE (processing_time) FROM udc_snapshots WHERE false
UNION ALL BY NAME
FROM usable PIVOT (
    arg_min(cell, place) FOR name IN (
        'MSISDN', 'IMSI', 'CSP', 'CSLOC', 'VLRADD', 'PDPCP', 'TICK', 'OBO', 'OBI', 'OBR',
        'TS11', 'TS21', 'TS22', 'PRBT', 'NAM', 'DCF', 'CAW', 'HOLD', 'CFB', 'CFNRC', 'CFNRY', 'CFU',
        'CLIR', 'SOCLIR', 'SOCLIP', 'CLIP', 'CAT',
        'EpsImeiSv', 'EpsLastUpdateLocationDate', 'EpsLastActivityDate',
        'EpsAccessRestriction', 'EpsStnSr', 'EpsAutomaticProvisioned',
        'EpsRoamAllow', 'EpsRoamRestrict', 'EpsRoamingServiceAreaId',
        'ImsLastActivityDate', 'ImsRoamAllow', 'ImsBarrInd', 'COLP', 'SOCOLP',
        'EpsIndDefContextId', 'EpsIndMappingContextId', 'EpsProfileId', 'EpsUserIpV4Address',
        'IMPI',
        'CFUT10FNUM', 'CFBTS10FNUM', 'CFNRCTS10FNUM', 'CFNRYTS10FNUM', 'DCFTS10FNUM', 'SCHAR')
    GROUP BY mscid, cdrtime, source_file)
WHERE msisdn IS NOT NULL
