-- uses: top_destinations
SELECT cdrtime, place, rule_label AS country, subscribers, pct
FROM top_destinations
WHERE rule_kind = 'country'
