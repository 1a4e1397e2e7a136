-- uses: porting_flows
SELECT days.mnp_date, days.operator_name,
       count(*) FILTER (direction = 'in') AS ported_in,
       count(*) FILTER (direction = 'out') AS ported_out,
       ported_in - ported_out AS net_change
FROM (SELECT mnp_date, unnest((SELECT list(operator_name) FROM carriers)) AS operator_name
      FROM (SELECT DISTINCT mnp_date FROM mnp_details)) AS days
LEFT JOIN porting_flows AS flows
       ON flows.mnp_date = days.mnp_date AND days.operator_name IN ('Home', flows.operator_name)
GROUP BY days.mnp_date, days.operator_name
