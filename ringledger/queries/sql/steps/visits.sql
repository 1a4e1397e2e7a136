-- Roaming rows with the label of their first matching rule of each kind.
-- uses: classified
SELECT cdrtime, msisdn, rule_kind, rule_label
FROM classified
JOIN (SELECT vlradd, rule_kind, arg_min(rule_label, rule_no) AS rule_label
      FROM (SELECT DISTINCT vlradd FROM classified WHERE roams)
      JOIN vlr_prefixes ON starts_with(vlradd, vlr_prefix)
      GROUP BY ALL) USING (vlradd)
