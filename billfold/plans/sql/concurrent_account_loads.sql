-- uses: aws_winners, gcp_picked_sums
WITH candidates AS (
    SELECT start_date, resource_group, source_system, region, amount, 1 AS precedence, versions FROM aws_winners
    UNION ALL
    SELECT start_date, resource_group, source_system, region, amount, if(wins, 2, 3), 1 FROM gcp_picked_sums
    UNION ALL
    SELECT start_date, resource_group, source_system, region, amount, 4, 0 FROM clean_spendings
)
SELECT start_date, resource_group, source_system, region, first(amount ORDER BY precedence)::DOUBLE AS amount,
       sum(versions)::BIGINT AS conform_rows
FROM candidates
GROUP BY ALL
