-- uses: subscribers
SELECT mscid, min(cdrtime) OVER (PARTITION BY mscid) AS first_seen, cdrtime AS last_seen,
       source_file, msisdn, imsi, tick, pdpcp, vlradd
FROM subscribers
QUALIFY row_number() OVER (
    PARTITION BY mscid ORDER BY (cdrtime, source_file, msisdn, imsi, tick, pdpcp, vlradd) DESC) = 1
