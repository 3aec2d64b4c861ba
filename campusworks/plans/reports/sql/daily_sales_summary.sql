SELECT strftime(l_shipdate, '%Y%m%d')::INTEGER AS time_key,
       coalesce(sum(try_cast(l_extendedprice::VARCHAR AS DECIMAL(12, 2))), 0)::DECIMAL(15, 2) AS amount_sold,
       coalesce(sum(try_cast(trunc(l_quantity) AS BIGINT)), 0)::BIGINT AS units_sold,
       (units_sold * 700)::DECIMAL(15, 2) AS amount_cost
FROM lineitem
GROUP BY 1
