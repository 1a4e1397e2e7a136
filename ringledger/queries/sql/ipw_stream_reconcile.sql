-- uses: ipw_reconciliation
SELECT process_date, msisdn, status, in_sipw::INT + in_kipw::INT + in_yipw::INT AS nodes_present
FROM ipw_reconciliation
WHERE status <> 'OK'
