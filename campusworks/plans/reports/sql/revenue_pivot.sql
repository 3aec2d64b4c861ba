WITH sales AS (
    SELECT l_shipdate::DATE AS sale_date, p_type, try_cast(l_extendedprice::VARCHAR AS DECIMAL(12, 2)) AS revenue
    FROM lineitem JOIN part ON l_partkey = p_partkey
)
SELECT sale_date,
       (sum(revenue) FILTER (p_type = 'ECONOMY'))::DECIMAL(22, 2) AS economy,
       (sum(revenue) FILTER (p_type = 'LARGE'))::DECIMAL(22, 2) AS large,
       (sum(revenue) FILTER (p_type = 'MEDIUM'))::DECIMAL(22, 2) AS medium,
       (sum(revenue) FILTER (p_type = 'PROMO'))::DECIMAL(22, 2) AS promo,
       (sum(revenue) FILTER (p_type = 'SMALL'))::DECIMAL(22, 2) AS small,
       (sum(revenue) FILTER (p_type = 'STANDARD'))::DECIMAL(22, 2) AS standard
FROM sales
GROUP BY ALL
