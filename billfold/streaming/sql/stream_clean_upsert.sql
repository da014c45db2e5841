-- uses: latest_versions
SELECT start_date, resource_group, source_system, region,
       if(latest.id IS NULL, stored.amount, latest.amount)::DOUBLE AS amount, latest.updated_at AS version_at
FROM clean_spendings AS stored
FULL JOIN latest_versions AS latest USING (start_date, resource_group, source_system, region)
