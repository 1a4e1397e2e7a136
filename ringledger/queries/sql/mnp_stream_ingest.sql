-- uses: porting_exports
SELECT mnp_date, prefix, nprefix, count(*) AS ported_count FROM porting_exports GROUP BY ALL
