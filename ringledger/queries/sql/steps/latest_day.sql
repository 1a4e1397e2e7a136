-- uses: classified
FROM classified WHERE cdrtime = (SELECT max(cdrtime) FROM udc_snapshots)
