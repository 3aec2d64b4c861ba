SELECT l_shipdate::DATE AS sale_date, p_type AS category,
       sum(try_cast(l_extendedprice::VARCHAR AS DECIMAL(12, 2)))::DECIMAL(22, 2) AS revenue
FROM lineitem JOIN part ON l_partkey = p_partkey
GROUP BY ALL
