WITH dated AS (
    SELECT *,
           CASE WHEN after_image.time_key BETWEEN 10000000 AND 99999999
                THEN try_strptime(after_image.time_key::VARCHAR, '%Y%m%d') END AS booked_on
    FROM sales_changes
), deciding AS (
    SELECT *
    FROM dated
    WHERE op = 'D'
       OR (op = 'I' OR op = 'U' AND before_image.time_key = after_image.time_key)
          AND booked_on IS NOT NULL AND product_key IS NOT NULL AND store_key IS NOT NULL
          AND after_image.amount_sold IS NOT NULL AND after_image.units_sold IS NOT NULL
          AND after_image.amount_cost IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY changed_at DESC, sale_change_id DESC) = 1
)
SELECT sale_id, after_image.time_key, product_key, store_key,
       after_image.amount_sold, after_image.units_sold, after_image.amount_cost,
       isodow(booked_on)::INTEGER AS day_of_week, day(booked_on)::INTEGER AS day_of_month,
       month(booked_on)::INTEGER AS month, quarter(booked_on)::INTEGER AS quarter, year(booked_on)::INTEGER AS year
FROM deciding
WHERE op <> 'D'
