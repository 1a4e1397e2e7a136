SELECT coalesce(day::VARCHAR, 'all') AS data_date,
       count(mnp_date) AS records,
       count(DISTINCT mnp_date) AS dates,
       count(*) FILTER (nprefix = 'QPM') AS qpm,
       count(*) FILTER (nprefix = 'QPI') AS qpi,
       count(*) FILTER (nprefix = 'QPE') AS qpe,
       count(*) FILTER (nprefix = 'QPQ') AS qpq
FROM (SELECT unnest(generate_series(min(mnp_date), max(mnp_date), INTERVAL 1 DAY))::DATE AS day
      FROM mnp_details)
LEFT JOIN mnp_details ON mnp_date = day
GROUP BY ROLLUP (day)
