-- uses: subscriber_entries
SELECT file_name, block_no,
       row_number() OVER (PARTITION BY file_name, block_no ORDER BY part)::INT AS entry_no,
       mscid, attr_count, msisdn, tick, apn_mapping
FROM subscriber_entries
