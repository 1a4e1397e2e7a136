-- uses: classified, latest_run
SELECT (SELECT max(process_date) FROM ipw_records) AS process_date,
       count(*) AS total_volte,
       count(*) FILTER (udc_issue = '-' AND status = 'OK') AS cnt_healthy,
       count(*) FILTER (udc_issue = 'No EPS Profile') AS cnt_no_profile,
       count(*) FILTER (udc_issue = 'Wrong APN Mapping') AS cnt_wrong_apn,
       count(*) FILTER (udc_issue = 'No IMS Identity') AS cnt_missing_impi,
       count(*) FILTER (status IS NULL) AS cnt_not_in_ipw,
       count(*) FILTER (status = 'MISSING') AS cnt_ipw_missing,
       count(*) FILTER (status = 'PATTERN_MISMATCH') AS cnt_ipw_mismatch,
       cnt_no_profile AS excl_no_profile,
       count(*) FILTER (udc_issue <> 'No EPS Profile' AND status IS NULL) AS excl_not_in_ipw,
       count(status) FILTER (udc_issue = 'Wrong APN Mapping') AS excl_wrong_apn,
       count(status) FILTER (udc_issue = 'No IMS Identity') AS excl_missing_impi,
       count(*) FILTER (udc_issue = '-' AND status = 'MISSING') AS excl_ipw_missing,
       count(*) FILTER (udc_issue = '-' AND status = 'PATTERN_MISMATCH') AS excl_ipw_mismatch,
       cnt_healthy AS excl_healthy
FROM classified LEFT JOIN latest_run USING (msisdn)
WHERE volte AND cdrtime = (SELECT max(process_date) FROM ipw_records)
