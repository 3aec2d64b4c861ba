WITH changes AS (
    SELECT DISTINCT sale_change_id, sale_id, changed_at,
           CASE WHEN op IN ('U', 'D') THEN before_image END AS was,
           CASE WHEN op IN ('I', 'U') THEN after_image END AS now
    FROM sales_changes
), entries AS (
    SELECT unnest([was, now]) AS fact, 0 AS stands, unnest([-1, 1]) AS sign
    FROM changes
    WHERE was IS NULL OR now IS NULL OR was.time_key IS NOT DISTINCT FROM now.time_key
    UNION ALL
    SELECT now, 1, -1
    FROM changes
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY changed_at DESC, sale_change_id DESC) = 1
)
SELECT fact.time_key,
       coalesce(sum(stands * fact.amount_sold), 0)::DECIMAL(15, 2) AS amount_sold,
       coalesce(sum(stands * fact.units_sold::BIGINT), 0)::BIGINT AS units_sold,
       coalesce(sum(stands * fact.amount_cost), 0)::DECIMAL(15, 2) AS amount_cost,
       coalesce(sum(sign * fact.amount_sold), 0)::DECIMAL(15, 2) AS amount_sold_drift,
       coalesce(sum(sign * fact.units_sold::BIGINT), 0)::BIGINT AS units_sold_drift,
       coalesce(sum(sign * fact.amount_cost), 0)::DECIMAL(15, 2) AS amount_cost_drift
FROM entries
WHERE fact IS NOT NULL
GROUP BY 1
