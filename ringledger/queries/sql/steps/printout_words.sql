-- The words of every line in the finished printouts of the three commands.
WITH printouts AS (
    SELECT file_name, command, unnest(texts) AS printout,
           generate_subscripts(texts, 1) AS printout_no
    FROM (SELECT *, regexp_extract_all(log_text, '(?s)' || command || '(.*?)END', 1) AS texts
          FROM (SELECT *, unnest(['<c7gsp;', '<c7gcp:gtrc=all;', '<c7spp:sp=all;']) AS command
                FROM switch_logs))
)
SELECT * EXCLUDE (line), regexp_extract_all(line, '\S+') AS words,
       array_to_string(words, ' ') AS line
FROM (SELECT file_name, command, printout_no, unnest(string_split(printout, e'\n')) AS line,
             generate_subscripts(string_split(printout, e'\n'), 1) AS line_no
      FROM printouts)
