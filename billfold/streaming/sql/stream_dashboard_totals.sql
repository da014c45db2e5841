-- uses: latest_versions
SELECT sum(amount)::DOUBLE AS value, source_system, region, start_date AS time, count(*) AS services
FROM latest_versions
GROUP BY ALL
