-- uses: ranked_gcp_lines, gcp_picked_sums
WITH lines AS (
    SELECT source_system, date_trunc('month', usage_start)::DATE AS month,
           coalesce(sum(cost) FILTER (is_newest), 0) AS newest, coalesce(sum(cost) FILTER (is_picked), 0) AS picked
    FROM ranked_gcp_lines
    GROUP BY ALL
), winners AS (
    SELECT source_system, date_trunc('month', start_date)::DATE AS month, coalesce(sum(amount), 0) AS kept
    FROM gcp_picked_sums
    WHERE wins
    GROUP BY ALL
)
SELECT source_system, month, newest::DOUBLE AS billed, picked::DOUBLE AS after_line_pick,
       kept::DOUBLE AS in_clean, (newest - kept)::DOUBLE AS lost
FROM lines JOIN winners USING (source_system, month)
