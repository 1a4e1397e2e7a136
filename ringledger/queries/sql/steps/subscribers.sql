-- Snapshot rows with missing text as ''.
SELECT mscid, cdrtime, coalesce(COLUMNS(* EXCLUDE (mscid, cdrtime, processing_time)), '')
FROM udc_snapshots
