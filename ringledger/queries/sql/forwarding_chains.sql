-- Walks backwards from the numbers that ring; whatever it never reaches is endless.
-- uses: latest_day
WITH RECURSIVE links AS (
    SELECT msisdn, min(cfut10fnum) AS next_number
    FROM latest_day
    WHERE cfu = '1' AND cfut10fnum <> ''
    GROUP BY msisdn
), ending (msisdn, final_number, hops) AS (
    SELECT msisdn, next_number, 1 FROM links WHERE next_number NOT IN (SELECT msisdn FROM links)
    UNION ALL
    SELECT links.msisdn, final_number, hops + 1
    FROM links JOIN ending ON next_number = ending.msisdn
)
SELECT msisdn, next_number, final_number, hops, hops IS NULL AS endless
FROM links LEFT JOIN ending USING (msisdn)
