-- uses: voice_metrics, data_sim_metrics
WITH days AS (
    SELECT *, total_subs AS everyone, data_sims_total AS data_sims
    FROM voice_metrics JOIN data_sim_metrics USING (cdrtime)
)
SELECT cdrtime AS report_date,
       CASE WHEN metric LIKE '%data%' THEN 'Data SIMs'
            WHEN metric IN ('roaming_subs', 'local_subs', 'fvno_subs') THEN 'Roaming'
            ELSE 'Voice' END AS category,
       metric, subscribers,
       100 * subscribers / nullif(if(metric LIKE 'data%g', data_sims, everyone), 0) AS pct
FROM (UNPIVOT days ON COLUMNS(* EXCLUDE (cdrtime, everyone, data_sims))
      INTO NAME metric VALUE subscribers)
