-- Works out every weekly load in full, and then takes each key's first and last.
-- uses: parsed_gcp_lines
WITH weeks AS (
    SELECT DISTINCT date_trunc('week', delivered_at)::DATE AS monday FROM gcp_export_lines
), current_lines AS (
    SELECT * FROM parsed_gcp_lines JOIN weeks ON delivered_at::DATE < monday + 7
    WHERE reason IS NULL
    QUALIFY delivered_at = max(delivered_at) OVER (
        PARTITION BY monday, source_system, usage_start, service, project_id)
), loads AS (
    SELECT monday, usage_start::DATE AS start_date, service AS resource_group, source_system,
           coalesce(region, 'region') AS region, max(usage_end)::DATE AS end_date,
           string_agg(DISTINCT project_id, ',' ORDER BY project_id) AS tags, sum(cost) AS amount
    FROM current_lines
    GROUP BY ALL
)
SELECT start_date, resource_group, source_system, region, first(end_date ORDER BY monday) AS end_date,
       first(tags ORDER BY monday) AS tags, last(amount ORDER BY monday)::DOUBLE AS amount,
       min(monday) AS first_week
FROM loads
GROUP BY ALL
