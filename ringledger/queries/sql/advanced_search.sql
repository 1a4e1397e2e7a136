-- uses: search_matches
SELECT search_name, msisdn, imsi, epsprofileid, tick, pdpcp, epsinddefcontextid, epsstnsr,
       apn_code, ip_address, epsaccessrestriction, cfu, cfb, "hold", caw
FROM search_matches
