WITH months AS (
    SELECT source_system, sku.id AS sku_id, usage.pricing_unit AS pricing_unit, currency,
           date_trunc('month', usage_start_time)::DATE AS month, sum(cost)::DOUBLE AS cost,
           sum(usage.amount_in_pricing_units) AS quantity,
           sum(cost) / sum(usage.amount_in_pricing_units) AS unit_price
    FROM gcp_line_items
    WHERE cost_type = 'regular' AND usage_start_time IS NOT NULL AND sku.id IS NOT NULL AND cost IS NOT NULL
      AND isfinite(usage.amount_in_pricing_units) AND usage.amount_in_pricing_units > 0
    GROUP BY ALL
)
SELECT this.*, earlier.cost AS previous_cost, this.quantity / earlier.quantity AS volume_ratio,
       this.unit_price / nullif(earlier.unit_price, 0) AS price_ratio,
       this.quantity * earlier.unit_price AS cost_at_old_price
FROM months AS this
JOIN months AS earlier
    ON earlier.source_system = this.source_system AND earlier.sku_id = this.sku_id
   AND earlier.pricing_unit IS NOT DISTINCT FROM this.pricing_unit
   AND earlier.currency IS NOT DISTINCT FROM this.currency
   AND earlier.month + INTERVAL 1 MONTH = this.month
