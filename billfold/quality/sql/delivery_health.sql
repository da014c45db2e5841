-- uses: landed_rows
WITH fetches AS (
    SELECT provider, source_system, delivered_at, min(record_id) AS first_id FROM landed_rows GROUP BY ALL
), compared AS (
    SELECT *, lag(delivered_at) OVER by_time AS previous_at,
           min(first_id) OVER (by_time ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS least_later_id,
           max(delivered_at) OVER (PARTITION BY provider) AS freshest
    FROM fetches
    WINDOW by_time AS (PARTITION BY provider, source_system ORDER BY delivered_at)
)
SELECT provider, source_system, count(*) AS deliveries, min(delivered_at) AS first_delivery,
       max(delivered_at) AS last_delivery,
       (last_delivery::DATE - first_delivery::DATE + 1 - count(DISTINCT delivered_at::DATE))::INT AS missed_days,
       max(epoch_us(delivered_at) - epoch_us(previous_at)) / 3.6e9 AS longest_gap_hours,
       (epoch_us(max(freshest)) - epoch_us(last_delivery)) / 3.6e9 AS hours_behind,
       count(*) FILTER (least_later_id < first_id) AS out_of_order
FROM compared
GROUP BY provider, source_system
