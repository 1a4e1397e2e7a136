-- uses: attribute_lines
WITH counted AS (
    SELECT name AS attr, raw_value, count(*) AS occurrences,
           regexp_replace(raw_value, '[^A-Za-z0-9+/=]', '', 'g') AS letters
    FROM attribute_lines
    WHERE name IN ('SCHAR', 'CFUT10FNUM', 'CFBTS10FNUM', 'CFNRCTS10FNUM', 'CFNRYTS10FNUM',
                   'DCFTS10FNUM')
    GROUP BY name, raw_value
), as_bytes AS (
    SELECT *, CASE WHEN length(letters) % 4 = 0 AND regexp_full_match(letters, '[^=]+={0,2}')
                   THEN regexp_extract_all(lower(hex(from_base64(letters))), '..') END AS bytes
    FROM counted
)
SELECT attr, raw_value,
       CASE WHEN attr = 'SCHAR'
            THEN list_reduce(
                [digit::BIGNUM FOR digit IN
                 string_split(unhex(array_to_string(list_reverse(bytes), ''))::BIT::VARCHAR, '')],
                lambda total, digit: total + total + digit)::VARCHAR
            ELSE nullif(array_to_string([reverse(pair) FOR pair IN bytes[2:]], ''), '')
       END AS decoded,
       occurrences
FROM as_bytes
