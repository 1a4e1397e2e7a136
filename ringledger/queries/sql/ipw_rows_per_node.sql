-- uses: ipw_summary
SELECT process_date, sipw_rows, kipw_rows, yipw_rows, other_rows FROM ipw_summary
