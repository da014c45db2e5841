-- Every group of every landed AWS page, with the reason if it is invalid. An unreadable page is one row.
WITH pages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS response FROM aws_cost_reports
), days AS (
    SELECT *, unnest(json_extract(response, '$.ResultsByTime[*]')) AS day,
           (response ->> '$.GroupDefinitions[0].Key') = 'REGION' AS swapped
    FROM pages
    WHERE json_type(response, '$.ResultsByTime') = 'ARRAY'
), items AS (
    SELECT report_id, source_system, run_date, delivered_at, swapped,
           day ->> '$.TimePeriod.Start' AS start_text, day ->> '$.TimePeriod.End' AS end_text,
           unnest(json_extract(day, '$.Groups[*]')) AS item
    FROM days
), typed AS (
    SELECT *, item ->> '$.Metrics.BlendedCost.Amount' AS amount_text,
           CASE WHEN regexp_full_match(start_text, '\d{4}-\d\d-\d\d')
                THEN try_cast(start_text AS DATE) END AS start_date,
           CASE WHEN regexp_full_match(end_text, '\d{4}-\d\d-\d\d')
                THEN try_cast(end_text AS DATE) END AS end_date,
           CASE WHEN swapped THEN item ->> '$.Keys[1]' ELSE item ->> '$.Keys[0]' END AS resource_group,
           CASE WHEN swapped THEN item ->> '$.Keys[0]' ELSE item ->> '$.Keys[1]' END AS region,
           CASE WHEN regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(amount_text AS DECIMAL(28, 10)) END AS amount
    FROM items
)
SELECT report_id, source_system, run_date, delivered_at, start_date, end_date, resource_group, region, amount,
       CASE WHEN start_date IS NULL OR (end_text IS NOT NULL AND end_date IS NULL) THEN 'bad_time'
            WHEN resource_group IS NULL THEN 'missing_service'
            WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'bad_amount' END AS reason
FROM typed
UNION ALL BY NAME
SELECT report_id, source_system, run_date, delivered_at, 'bad_payload' AS reason
FROM pages
WHERE json_type(response, '$.ResultsByTime') IS DISTINCT FROM 'ARRAY'
