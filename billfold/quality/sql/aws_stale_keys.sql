-- uses: aws_versions, aws_winners
SELECT start_date, resource_group, source_system, region, amount::DOUBLE AS amount,
       delivered_at AS last_seen_at, max(later_at) AS day_seen_at, count(*) AS missed_deliveries
FROM aws_winners
JOIN (SELECT DISTINCT source_system, start_date, delivered_at AS later_at FROM aws_versions)
    USING (source_system, start_date)
WHERE later_at > delivered_at
GROUP BY ALL
