-- uses: latest_day, listed
WITH matches AS (
    SELECT msisdn AS search_value, 'MSISDN' AS search_field, * FROM latest_day
    UNION ALL
    SELECT imsi, 'IMSI', * FROM latest_day
), profiles AS (
    SELECT search_value, search_field, mscid, msisdn, imsi, tick, pdpcp, epsprofileid,
           epsinddefcontextid, epsstnsr, epsuseripv4address, cfu, cfb, "hold", caw, ts11, ts21,
           ts22, dcf, epsaccessrestriction, cdrtime, cfut10fnum, cfbts10fnum, cfnrcts10fnum,
           cfnryts10fnum, dcfts10fnum
    FROM matches
    WHERE search_value IN (SELECT msisdn FROM listed)
)
SELECT * EXCLUDE (mscid)
FROM profiles
QUALIFY row_number() OVER (PARTITION BY search_value, search_field ORDER BY profiles) = 1
