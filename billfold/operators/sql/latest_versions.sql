-- The winning conform row of each clean key.
-- uses: keyed_versions
SELECT *, count(*) OVER same_key AS versions
FROM keyed_versions
WINDOW same_key AS (PARTITION BY start_date, resource_group, source_system, region)
QUALIFY row_number() OVER (same_key ORDER BY updated_at DESC, end_date, tags, amount) = 1
