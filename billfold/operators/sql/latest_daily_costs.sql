-- uses: latest_versions
SELECT start_date, resource_group, source_system, region, end_date, tags, amount::DOUBLE AS amount,
       updated_at, versions
FROM latest_versions
