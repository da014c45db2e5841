SELECT source_system, usage_start_time::DATE AS start_date, usage_end_time::DATE AS end_date,
       service.description AS resource_group, project.id AS tags, location.region AS region,
       sum(cost)::DOUBLE AS amount, count(*) AS line_count
FROM gcp_line_items
WHERE usage_start_time IS NOT NULL
GROUP BY ALL
