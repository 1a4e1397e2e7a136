-- uses: historical_trends
SELECT cdrtime,
       total_subs - first(total_subs) OVER two_days AS total_subs_delta,
       volte_subs - first(volte_subs) OVER two_days AS volte_subs_delta,
       vowifi_subs - first(vowifi_subs) OVER two_days AS vowifi_subs_delta,
       fiveg_subs - first(fiveg_subs) OVER two_days AS fiveg_subs_delta,
       healthy_volte - first(healthy_volte) OVER two_days AS healthy_volte_delta,
       unhealthy_volte - first(unhealthy_volte) OVER two_days AS unhealthy_volte_delta
FROM historical_trends
WINDOW two_days AS (ORDER BY cdrtime ROWS 1 PRECEDING)
