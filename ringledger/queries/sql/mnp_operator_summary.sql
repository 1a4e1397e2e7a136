-- uses: carriers
SELECT mnp_date, prefix, nprefix,
       coalesce(origin.operator_name, 'Other') AS operator_name,
       if(nprefix = 'QPM', 'Ported In',
          coalesce('Ported to ' || target.operator_name, nprefix)) AS porting_type,
       count(*) AS ported_count
FROM mnp_details
LEFT JOIN carriers AS origin ON prefix = origin.own_prefix
LEFT JOIN carriers AS target ON nprefix = target.own_code
GROUP BY ALL
