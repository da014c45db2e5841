-- uses: gcp_lossless_sums
SELECT start_date, resource_group, source_system, region,
       if(stored.id IS NULL, loaded.end_date, stored.end_date) AS end_date,
       if(stored.id IS NULL, loaded.tags, stored.tags) AS tags,
       if(loaded.line_count IS NULL, stored.amount, loaded.amount)::DOUBLE AS amount
FROM clean_spendings AS stored
FULL JOIN gcp_lossless_sums AS loaded USING (start_date, resource_group, source_system, region)
