WITH marked AS (
    SELECT *, row_number() OVER in_order = 1 OR amount IS DISTINCT FROM lag(amount) OVER in_order AS starts_run
    FROM conform_spendings
    WINDOW in_order AS (PARTITION BY start_date, end_date, resource_group, source_system, tags, region
                        ORDER BY updated_at, id)
), runs AS (
    SELECT *, last_value(if(starts_run, id, NULL) IGNORE NULLS) OVER (
                  PARTITION BY start_date, end_date, resource_group, source_system, tags, region
                  ORDER BY updated_at, id) AS run
    FROM marked
)
SELECT id, updated_at, start_date, end_date, resource_group, amount::DOUBLE AS amount, source_system, tags,
       region, count(*) OVER same_run AS run_length, min(updated_at) OVER same_run AS first_seen_at
FROM runs
WINDOW same_run AS (PARTITION BY run)
QUALIFY row_number() OVER (same_run ORDER BY updated_at DESC, id DESC) = 1
