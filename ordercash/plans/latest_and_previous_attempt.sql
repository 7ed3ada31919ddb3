-- Newest and second-newest attempt per request across books.
WITH x AS (
  SELECT branch_id, order_nbr, status, crtd_datetime,
         row_number() OVER (PARTITION BY branch_id, order_nbr ORDER BY crtd_datetime DESC, sequence DESC, bat_nbr DESC) AS rn
  FROM deliveries)
SELECT a.branch_id, a.order_nbr, a.status AS latest_status, a.crtd_datetime AS latest_time,
       b.status AS previous_status, b.crtd_datetime AS previous_time
FROM x a LEFT JOIN x b ON b.branch_id = a.branch_id AND b.order_nbr = a.order_nbr AND b.rn = 2
WHERE a.rn = 1
