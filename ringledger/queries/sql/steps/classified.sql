-- Snapshot rows with the classes that several queries count.
-- uses: subscribers
SELECT *,
       tick = '215' AS volte,
       regexp_matches(epsprofileid, '(?s)^[35]..') AND epsprofileid = pdpcp AS five_g,
       tick IN ('190', '201', '203', '205') AS circuit_switched,
       vlradd <> '' AND vlradd NOT LIKE '1920117900%' AS roams,
       tick = '' AND pdpcp || epsinddefcontextid <> '' AS data_sim,
       epsindmappingcontextid IN ('15$2008300586', '15$1008300586') AS apn_mapped,
       CASE WHEN epsprofileid = '' THEN 'No EPS Profile'
            WHEN NOT apn_mapped THEN 'Wrong APN Mapping'
            WHEN impi = '' THEN 'No IMS Identity'
            ELSE '-' END AS udc_issue,
       right(regexp_extract(epsuseripv4address, '^([^$]*)\$', 1), 3) AS apn_code,
       split_part(epsuseripv4address, '$', 2) AS ip_address
FROM subscribers
