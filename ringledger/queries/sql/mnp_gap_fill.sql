-- uses: porting_exports
FROM porting_exports WHERE mnp_date NOT IN (SELECT mnp_date FROM mnp_details)
