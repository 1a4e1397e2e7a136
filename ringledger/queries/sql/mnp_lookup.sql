-- uses: mnp_lookup_history, subscribers
SELECT msisdn,
       coalesce(operator_name, 'Unknown') AS original_operator,
       mnp_date IS NOT NULL AS ported,
       mnp_date AS last_mnp_date,
       coalesce(porting_status, 'With ' || original_operator) AS current_status,
       cdrtime, imsi, tick, pdpcp
FROM (SELECT DISTINCT msisdn FROM listed)
LEFT JOIN (FROM mnp_lookup_history WHERE place = 1) USING (msisdn)
LEFT JOIN subscribers USING (msisdn)
LEFT JOIN carriers ON own_prefix = msisdn[:4]
QUALIFY row_number() OVER (PARTITION BY msisdn ORDER BY cdrtime DESC, mscid, imsi, tick, pdpcp) = 1
