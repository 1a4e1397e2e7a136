-- uses: listed, latest_day, latest_run
SELECT msisdn, mscid IS NOT NULL AS in_udc, volte AS is_volte, epsprofileid <> '' AS has_profile,
       apn_mapped AS apn_ok, impi <> '' AS has_impi, in_sipw IS TRUE AS in_sipw,
       in_kipw IS TRUE AS in_kipw, in_yipw IS TRUE AS in_yipw, status AS ipw_status
FROM listed LEFT JOIN latest_day USING (msisdn) LEFT JOIN latest_run USING (msisdn)
QUALIFY row_number() OVER (
    PARTITION BY msisdn ORDER BY mscid, tick, epsprofileid, epsindmappingcontextid, impi) = 1
