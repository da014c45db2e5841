-- uses: keyed_versions
WITH instants AS (
    SELECT DISTINCT ON (start_date, resource_group, source_system, region, updated_at) *
    FROM keyed_versions
    ORDER BY end_date, tags, amount
), changes AS (
    SELECT * FROM instants
    WINDOW in_order AS (PARTITION BY start_date, resource_group, source_system, region ORDER BY updated_at)
    QUALIFY row_number() OVER in_order = 1 OR amount IS DISTINCT FROM lag(amount) OVER in_order
)
SELECT start_date, resource_group, source_system, region, (row_number() OVER by_time)::INT AS version_no,
       amount::DOUBLE AS amount, updated_at AS valid_from, lead(updated_at) OVER by_time AS valid_to
FROM changes
WINDOW by_time AS (PARTITION BY start_date, resource_group, source_system, region ORDER BY updated_at)
