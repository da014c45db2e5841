SELECT grouping(source_system, resource_group, region, month)::INT AS rolled_up, source_system, resource_group,
       region, month, sum(amount)::DOUBLE AS amount, count(*) AS row_count,
       count(DISTINCT start_date) AS active_days
FROM (SELECT *, date_trunc('month', start_date)::DATE AS month FROM clean_spendings)
GROUP BY CUBE (source_system, resource_group, region, month)
HAVING count(*) > 0
