-- uses: latest_versions
SELECT start_date, resource_group, source_system, region,
       CASE WHEN clean.id IS NULL THEN 'only_conform'
            WHEN latest.id IS NULL THEN 'only_clean'
            ELSE 'differs' END AS status,
       latest.amount::DOUBLE AS conform_amount, clean.amount::DOUBLE AS clean_amount,
       (coalesce(latest.amount, 0) - coalesce(clean.amount, 0))::DOUBLE AS difference
FROM latest_versions AS latest
FULL JOIN clean_spendings AS clean USING (start_date, resource_group, source_system, region)
WHERE clean.id IS NULL OR latest.id IS NULL OR latest.amount IS DISTINCT FROM clean.amount
