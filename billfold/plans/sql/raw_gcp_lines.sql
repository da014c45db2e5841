-- The valid lines of the GCP files in the raw table, marked like the landed ones.
WITH lines AS (
    SELECT id, source_system, updated_at,
           unnest(json_extract(CASE WHEN json_valid(payload) THEN payload::JSON END, '$[*]')) AS line
    FROM raw_data
    WHERE source_system IS NOT NULL
), typed AS (
    SELECT id, source_system, updated_at, line ->> '$.usage_start_time' AS start_text,
           line ->> '$.usage_end_time' AS end_text, line ->> '$.cost' AS cost_text,
           try_cast(start_text AS TIMESTAMPTZ) AS usage_start, try_cast(end_text AS TIMESTAMPTZ) AS usage_end,
           try_cast(cost_text AS DECIMAL(28, 10)) AS cost, line ->> '$.service.description' AS service,
           line ->> '$.sku.id' AS sku_id, line ->> '$.project.id' AS project_id,
           line ->> '$.location.region' AS region,
           '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)' AS iso_instant
    FROM lines
)
SELECT *, updated_at = max(updated_at) OVER same_hour AS is_newest,
       row_number() OVER (same_hour ORDER BY updated_at DESC, sku_id, region, usage_end, cost) = 1 AS is_picked
FROM typed
WHERE service IS NOT NULL
  AND regexp_full_match(start_text, iso_instant) AND usage_start IS NOT NULL
  AND (end_text IS NULL OR (regexp_full_match(end_text, iso_instant) AND usage_end IS NOT NULL))
  AND (cost_text IS NULL
       OR (regexp_full_match(cost_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND cost IS NOT NULL))
WINDOW same_hour AS (PARTITION BY source_system, usage_start, service, project_id)
