-- What the export files must add up to. The number of shards is open.
SELECT source_system, strftime(export_time, '%Y%m%d') AS file_day, count(*) AS line_count,
       sum(coalesce(len(credits), 0))::BIGINT AS credit_count, sum(cost)::DOUBLE AS cost,
       min(usage_start_time) AS first_usage, max(usage_start_time) AS last_usage
FROM gcp_line_items
WHERE export_time IS NOT NULL
GROUP BY ALL
