-- uses: ipw_reconciliation
FROM ipw_reconciliation WHERE process_date = (SELECT max(process_date) FROM ipw_records)
