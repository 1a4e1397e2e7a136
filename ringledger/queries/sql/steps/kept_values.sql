-- uses: attribute_lines
SELECT file_name, block_no, part, name,
       coalesce(arg_max(raw_value, line_no) FILTER (
                    name = 'EpsIndMappingContextId'
                    AND raw_value IN ('15$2008300586', '15$1008300586')),
                arg_min(raw_value, line_no)) AS kept
FROM attribute_lines
GROUP BY ALL
