-- uses: keyed_versions, latest_versions
WITH at_close AS (
    SELECT DISTINCT ON (start_date, resource_group, source_system, region) *
    FROM keyed_versions
    WHERE updated_at <= TIMESTAMPTZ '2024-03-01 12:00:00+00'
    ORDER BY updated_at DESC, end_date, tags, amount
)
SELECT source_system, date_trunc('month', start_date)::DATE AS month, count(at_close.id) AS keys_then,
       count(*) AS keys_now, coalesce(sum(at_close.amount), 0)::DOUBLE AS amount_then,
       coalesce(sum(latest.amount), 0)::DOUBLE AS amount_now,
       sum(coalesce(latest.amount, 0) - coalesce(at_close.amount, 0))::DOUBLE AS difference
FROM latest_versions AS latest LEFT JOIN at_close USING (start_date, resource_group, source_system, region)
GROUP BY ALL
