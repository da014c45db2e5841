-- uses: spend_by_region_daily, spend_by_source, top_services_daily
(SELECT 1 AS panel, source_system, region, time, value FROM spend_by_region_daily ORDER BY ALL LIMIT 50)
UNION ALL
(SELECT 2, source_system, NULL, NULL, sum FROM spend_by_source ORDER BY source_system LIMIT 50)
UNION ALL
(SELECT 3, source_system, region, time, value FROM top_services_daily)
