-- uses: raw_gcp_lines
SELECT usage_start::DATE AS start_date, usage_end::DATE AS end_date, service AS resource_group,
       sum(cost)::DOUBLE AS amount, source_system, project_id AS tags, region
FROM raw_gcp_lines
WHERE is_picked
GROUP BY ALL
