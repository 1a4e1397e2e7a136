-- uses: top_destinations
SELECT cdrtime, place, split_part(rule_label, ' - ', 1) AS country,
       regexp_replace(rule_label, '(?s)^.*? - ', '') AS operator_name, subscribers, pct
FROM top_destinations
WHERE rule_kind = 'operator'
