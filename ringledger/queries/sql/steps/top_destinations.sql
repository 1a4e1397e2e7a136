-- uses: visits
WITH ranked AS (
    SELECT cdrtime, rule_kind, rule_label, count(DISTINCT msisdn) AS subscribers,
           row_number() OVER (PARTITION BY cdrtime, rule_kind
                              ORDER BY count(DISTINCT msisdn) DESC, rule_label)::INT AS place
    FROM visits
    WHERE NOT (rule_kind = 'operator' AND rule_label = '')
    GROUP BY cdrtime, rule_kind, rule_label
)
SELECT *, 100 * subscribers / sum(subscribers) OVER (PARTITION BY cdrtime, rule_kind) AS pct
FROM ranked
WHERE place <= 10
