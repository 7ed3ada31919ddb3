-- Highest-sequence attempt per request and book, with ship time and attempt count.
SELECT branch_id, bat_nbr, order_nbr, sequence, status, coalesce(lupd_datetime, crtd_datetime) AS ship_time,
       count(*) OVER (PARTITION BY branch_id, bat_nbr, order_nbr) AS attempts
FROM deliveries
QUALIFY row_number() OVER (PARTITION BY branch_id, bat_nbr, order_nbr ORDER BY sequence DESC) = 1
