-- uses: distinct_aws_items
WITH spans AS (
    SELECT source_system, service, blended_cost, epoch_us(usage_start) AS starts,
           if(usage_end > usage_start, epoch_us(usage_end), starts + 1) AS ends,
           replace(abs(blended_cost)::VARCHAR, '.', '')::HUGEINT AS units
    FROM distinct_aws_items
    WHERE usage_start IS NOT NULL AND blended_cost IS NOT NULL
), days AS (
    SELECT *, unnest(range(starts - starts % 86400000000, ends, 86400000000)) AS midnight FROM spans
), pieces AS (
    SELECT *, least(ends, midnight + 86400000000) - greatest(starts, midnight) AS overlap FROM days
)
SELECT source_system, service, make_timestamp(midnight)::DATE AS usage_day,
       sum(sign(blended_cost) * ((2 * units * overlap + ends - starts) // (2 * (ends - starts)))) / 1e10
           AS amortized_cost,
       sum(if(midnight <= starts, blended_cost, 0))::DOUBLE AS billed_cost, count(*) AS items
FROM pieces
GROUP BY ALL
