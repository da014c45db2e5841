SELECT source_system, delivered_at, strlen(payload) AS payload_bytes, sha256(payload) AS payload_sha256,
       TIMESTAMPTZ '2024-04-10 02:00:00+00' AS created_at, TIMESTAMPTZ '2024-04-10 02:00:00+00' AS updated_at
FROM aws_cost_reports
WHERE payload <> ''
