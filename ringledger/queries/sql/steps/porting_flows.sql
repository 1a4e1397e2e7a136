-- The porting records between the home operator and a rival.
-- uses: carriers
SELECT operator_name, if(prefix = '2011', 'out', 'in') AS direction, mnp_date,
       mnp_date >= (SELECT max(mnp_date) - 7 FROM mnp_details) AS recent
FROM mnp_details
JOIN carriers ON prefix = own_prefix AND nprefix = 'QPM' OR prefix = '2011' AND nprefix = own_code
WHERE operator_name <> 'Home'
