SELECT source_system, service.description AS service, currency,
       date_trunc('hour', usage_start_time) AS hour_start, count(*) AS line_count,
       sum(coalesce(cost, 0))::DOUBLE AS cost,
       sum(coalesce(cost, 0) + coalesce(list_sum([credit.amount FOR credit IN credits]), 0))::DOUBLE AS net_cost,
       count(*) FILTER (export_time > usage_start_time + INTERVAL 24 HOURS) AS late_lines
FROM gcp_line_items
WHERE usage_start_time IS NOT NULL
GROUP BY ALL
