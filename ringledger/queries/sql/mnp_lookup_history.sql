-- uses: carriers, listed
SELECT msisdn,
       row_number() OVER (PARTITION BY msisdn ORDER BY mnp_date DESC, nprefix DESC)::INT AS place,
       mnp_date, nprefix,
       coalesce(if(nprefix = 'QPM', 'Ported IN to ', 'Ported OUT to ') || operator_name,
                nprefix) AS porting_status
FROM mnp_details LEFT JOIN carriers ON nprefix = own_code
WHERE msisdn IN (SELECT msisdn FROM listed)
QUALIFY place <= 10
