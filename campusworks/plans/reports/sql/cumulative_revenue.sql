SELECT l_orderkey, l_linenumber, l_shipdate::DATE AS sale_date,
       try_cast(l_extendedprice::VARCHAR AS DECIMAL(12, 2)) AS revenue,
       (sum(revenue) OVER (ORDER BY sale_date NULLS LAST))::DECIMAL(22, 2) AS cumulative_revenue
FROM lineitem
