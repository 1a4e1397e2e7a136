-- uses: latest_day, listed
SELECT list_name, msisdn, imsi, tick, pdpcp, cfu, cfb, "hold", caw, ts11, ts21, ts22,
       epsaccessrestriction, count(*) AS record_count
FROM listed JOIN latest_day USING (msisdn)
GROUP BY ALL
