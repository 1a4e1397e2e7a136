-- uses: log_routing_cases
WITH titles AS (
    SELECT file_name, words[4] AS gt,
           arg_max(regexp_extract(words[5], '^\d+'), [printout_no, line_no]) AS gtrc
    FROM printout_words
    WHERE command = '<c7gsp;' AND regexp_matches(line, '^\d+ \d+ \d+ 201179\d{6,} \d')
    GROUP BY 1, 2
), nodes AS (
    SELECT file_name, words[1] AS pc, arg_max(name, [printout_no, line_no]) AS node
    FROM (SELECT *, if(words[2] = 'OWNSP', words[3], words[2]) AS name FROM printout_words)
    WHERE command = '<c7spp:sp=all;' AND regexp_full_match(words[1], '[0-9-]+') AND name <> 'OWNSP'
    GROUP BY 1, 2
)
SELECT file_name, gt, gtrc, coalesce(pc, '') AS pc, coalesce(node, '') AS node
FROM titles
LEFT JOIN log_routing_cases USING (file_name, gtrc)
LEFT JOIN nodes USING (file_name, pc)
