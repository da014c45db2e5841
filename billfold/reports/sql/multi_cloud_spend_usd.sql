-- uses: distinct_aws_items
WITH ledger AS (
    SELECT source_system, usage_start_time, currency, cost,
           CASE WHEN isfinite(currency_conversion_rate) AND currency_conversion_rate > 0
                THEN currency_conversion_rate END AS own_rate
    FROM gcp_line_items
    WHERE usage_start_time IS NOT NULL
), quotes AS (
    SELECT currency, usage_start_time, max(own_rate) AS latest_rate
    FROM ledger
    WHERE own_rate IS NOT NULL
    GROUP BY ALL
), converted AS (
    SELECT 'gcp' AS provider, source_system, ledger.usage_start_time::DATE AS usage_day,
           (cost / coalesce(own_rate, latest_rate))::VARCHAR::DECIMAL(36, 10) AS usd,
           own_rate IS NULL AND latest_rate IS NOT NULL AS borrowed
    FROM ledger ASOF LEFT JOIN quotes USING (currency, usage_start_time)
    WHERE cost IS NOT NULL
    UNION ALL
    SELECT 'aws', source_system, usage_start::DATE, blended_cost, false
    FROM distinct_aws_items
    WHERE usage_start IS NOT NULL AND blended_cost IS NOT NULL
)
SELECT provider, source_system, usage_day, coalesce(sum(usd), 0)::DOUBLE AS cost_usd, count(*) AS items,
       count(*) FILTER (borrowed) AS borrowed_rates, count(*) FILTER (usd IS NULL) AS unconverted
FROM converted
GROUP BY ALL
