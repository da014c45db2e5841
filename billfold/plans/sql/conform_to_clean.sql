-- uses: latest_versions
SELECT coalesce(stored.id::VARCHAR,
                sha256(to_json(struct_pack(start_date := start_date, resource_group := resource_group,
                                           source_system := source_system, region := region)))[:32]) AS id,
       coalesce(stored.created_at, TIMESTAMPTZ '2024-04-10 02:00:00+00') AS created_at,
       if(latest.id IS NULL, stored.updated_at, TIMESTAMPTZ '2024-04-10 02:00:00+00') AS updated_at,
       start_date, resource_group, source_system, region,
       if(stored.id IS NULL, latest.end_date, stored.end_date) AS end_date,
       if(stored.id IS NULL, latest.tags, stored.tags) AS tags,
       if(latest.id IS NULL, stored.amount, latest.amount)::DOUBLE AS amount
FROM clean_spendings AS stored
FULL JOIN latest_versions AS latest USING (start_date, resource_group, source_system, region)
