-- uses: daily_kpis, cs_service_distribution, network_distribution, vowifi_distribution
-- uses: call_feature_adoption, top_destinations
SELECT report_date, 'Summary' AS sheet, category, metric AS item, subscribers, pct FROM daily_kpis
UNION ALL
SELECT cdrtime, 'CS Services', NULL, service_type, subscribers, pct FROM cs_service_distribution
UNION ALL
SELECT cdrtime, 'Network', NULL, network_type, subscribers, pct FROM network_distribution
UNION ALL
SELECT cdrtime, 'VoWiFi', NULL, vowifi_status, subscribers, pct FROM vowifi_distribution
UNION ALL
SELECT cdrtime, 'Call Features', NULL, feature, subscribers, pct FROM call_feature_adoption
UNION ALL
SELECT cdrtime, if(rule_kind = 'country', 'Roaming Countries', 'Roaming Operators'), NULL,
       rule_label, subscribers, pct
FROM top_destinations
WHERE rule_kind IN ('country', 'operator')
