SELECT cdrtime,
       row_number() OVER days AS day_no,
       lag(cdrtime) OVER days AS prev_day,
       lead(cdrtime) OVER days AS next_day
FROM (SELECT DISTINCT cdrtime FROM udc_snapshots)
WINDOW days AS (ORDER BY cdrtime)
