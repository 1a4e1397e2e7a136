-- uses: daily_kpis
FROM daily_kpis QUALIFY dense_rank() OVER (ORDER BY report_date DESC) <= 15
