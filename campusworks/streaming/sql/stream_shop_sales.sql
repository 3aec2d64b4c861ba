WITH changes AS (
    SELECT DISTINCT sale_change_id,
           CASE WHEN op IN ('U', 'D') THEN before_image END AS was,
           CASE WHEN op IN ('I', 'U') THEN after_image END AS now
    FROM sales_changes
), entries AS (
    SELECT unnest([was, now]) AS fact, unnest([-1, 1]) AS sign
    FROM changes
    WHERE was IS NULL OR now IS NULL OR was.time_key IS NOT DISTINCT FROM now.time_key
)
SELECT fact.time_key,
       coalesce(sum(sign * fact.amount_sold), 0)::DECIMAL(15, 2) AS amount_sold,
       coalesce(sum(sign * fact.units_sold::BIGINT), 0)::BIGINT AS units_sold,
       coalesce(sum(sign * fact.amount_cost), 0)::DECIMAL(15, 2) AS amount_cost
FROM entries
WHERE fact IS NOT NULL
GROUP BY 1
