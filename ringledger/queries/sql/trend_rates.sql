-- uses: historical_trends
SELECT cdrtime, total_subs,
       100 * volte_subs / total_subs AS volte_pct,
       100 * vowifi_subs / total_subs AS vowifi_pct,
       100 * fiveg_subs / total_subs AS fiveg_pct,
       100 * healthy_volte / greatest(volte_subs, 1) AS health_rate_pct,
       100 * fiveg_subs / technologies AS fiveg_share,
       100 * volte_subs / technologies AS volte_share,
       100 * fourg_cs_subs / technologies AS fourg_cs_share,
       100 * twog3g_subs / technologies AS twog3g_share
FROM (SELECT *, greatest(fiveg_subs + volte_subs + fourg_cs_subs + twog3g_subs, 1) AS technologies
      FROM historical_trends)
