-- A line's shape has one letter per word: n for a number, c for a code word, x for any other.
-- uses: printout_words
WITH shaped AS (
    SELECT *,
           array_to_string([CASE WHEN regexp_full_match(word, '\d+') THEN 'n'
                                 WHEN regexp_matches(word, '^\d+-\d') THEN 'c'
                                 ELSE 'x' END FOR word IN words], '') AS shape,
           coalesce(arg_max('PSP' NOT IN line, line_no)
                        FILTER (line LIKE 'GTRC%' AND ('PSP' IN line OR 'PRIO' IN line))
                        OVER (PARTITION BY file_name, printout_no ORDER BY line_no),
                    false) AS by_priority
    FROM printout_words
    WHERE command = '<c7gcp:gtrc=all;'
)
SELECT file_name, words[1] AS gtrc,
       unnest([word FOR word IN words IF regexp_matches(word, '^\d+-\d')]) AS pc
FROM shaped
WHERE NOT by_priority AND shape LIKE 'n___%'
UNION
SELECT file_name,
       arg_max(words[1], line_no) FILTER (shape LIKE 'nnnc%')
           OVER (PARTITION BY file_name, printout_no ORDER BY line_no) AS gtrc,
       regexp_extract(words[strpos(shape, 'c')], '^\d+-\d+')
FROM shaped
WHERE by_priority AND (shape LIKE 'nnnc%' OR shape LIKE 'nnc%')
QUALIFY gtrc IS NOT NULL
