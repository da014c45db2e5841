-- Every non-blank landed GCP line, with the reason if it is invalid.
WITH lines AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS line
    FROM gcp_export_lines
    WHERE NOT regexp_full_match(payload, '[ \t]*')
), texts AS (
    SELECT *, line ->> '$.usage_start_time' AS start_text, line ->> '$.usage_end_time' AS end_text,
           line ->> '$.cost' AS cost_text,
           '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)' AS iso_instant
    FROM lines
)
SELECT line_id, source_system, file_name, delivered_at,
       CASE WHEN regexp_full_match(start_text, iso_instant)
            THEN try_cast(start_text AS TIMESTAMPTZ) END AS usage_start,
       CASE WHEN regexp_full_match(end_text, iso_instant)
            THEN try_cast(end_text AS TIMESTAMPTZ) END AS usage_end,
       line ->> '$.service.description' AS service, line ->> '$.sku.id' AS sku_id,
       line ->> '$.project.id' AS project_id, line ->> '$.location.region' AS region,
       CASE WHEN regexp_full_match(cost_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(cost_text AS DECIMAL(28, 10)) END AS cost,
       CASE WHEN json_type(line) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
            WHEN usage_start IS NULL OR (end_text IS NOT NULL AND usage_end IS NULL) THEN 'bad_time'
            WHEN service IS NULL THEN 'missing_service'
            WHEN cost_text IS NOT NULL AND cost IS NULL THEN 'bad_amount' END AS reason
FROM texts
