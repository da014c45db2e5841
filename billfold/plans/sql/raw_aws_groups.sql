-- The valid groups of the AWS responses in the raw table.
WITH responses AS (
    SELECT id, source_system, updated_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS response
    FROM raw_data
    WHERE source_system IS NOT NULL
), days AS (
    SELECT id, source_system, updated_at, unnest(json_extract(response, '$.ResultsByTime[*]')) AS day,
           (response ->> '$.GroupDefinitions[0].Key') = 'REGION' AS swapped
    FROM responses
), items AS (
    SELECT id, source_system, updated_at, swapped, day ->> '$.TimePeriod.Start' AS start_text,
           day ->> '$.TimePeriod.End' AS end_text, unnest(json_extract(day, '$.Groups[*]')) AS item
    FROM days
), typed AS (
    SELECT *, item ->> '$.Metrics.BlendedCost.Amount' AS amount_text,
           try_cast(start_text AS DATE) AS start_date, try_cast(end_text AS DATE) AS end_date,
           CASE WHEN swapped THEN item ->> '$.Keys[1]' ELSE item ->> '$.Keys[0]' END AS resource_group,
           CASE WHEN swapped THEN item ->> '$.Keys[0]' ELSE item ->> '$.Keys[1]' END AS region,
           try_cast(amount_text AS DECIMAL(28, 10)) AS amount
    FROM items
)
SELECT start_date, end_date, resource_group, amount, source_system, NULL::VARCHAR AS tags, region, updated_at, id
FROM typed
WHERE resource_group IS NOT NULL
  AND start_text = start_date::VARCHAR
  AND (end_text IS NULL OR end_text = end_date::VARCHAR)
  AND (amount_text IS NULL
       OR (regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND amount IS NOT NULL))
