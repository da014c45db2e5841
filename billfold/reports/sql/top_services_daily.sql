-- uses: top_services
SELECT sum(amount)::DOUBLE AS value, source_system, resource_group AS region, start_date AS time
FROM clean_spendings SEMI JOIN top_services USING (source_system, resource_group)
GROUP BY ALL
ORDER BY time DESC
