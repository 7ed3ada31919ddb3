-- Delivered by the promised deadline? The clock is the latest delivery update in the data.
WITH r AS (
  SELECT branch_id, order_nbr,
    CASE WHEN isodow(crtd_datetime) IN (1, 2, 3) OR (isodow(crtd_datetime) = 4 AND hour(crtd_datetime) < 12)
           THEN crtd_datetime + INTERVAL 36 HOUR
         WHEN isodow(crtd_datetime) = 4 OR (isodow(crtd_datetime) = 5 AND hour(crtd_datetime) < 12)
           THEN crtd_datetime + INTERVAL 72 HOUR
         WHEN isodow(crtd_datetime) = 5 OR (isodow(crtd_datetime) = 6 AND hour(crtd_datetime) < 12)
           THEN crtd_datetime + INTERVAL 84 HOUR
         ELSE CAST(CAST(crtd_datetime AS DATE) + CASE WHEN isodow(crtd_datetime) = 7 THEN 2 ELSE 3 END AS TIMESTAMP)
              + INTERVAL 12 HOUR END AS deadline
  FROM requests),
d AS (
  SELECT d.branch_id, d.order_nbr,
         coalesce(min(d.lupd_datetime) FILTER (WHERE d.status = 'C'),
                  min(b.approve_date) FILTER (WHERE b.status = 'C' AND b.delivery_unit = 'TP')) AS done
  FROM deliveries d LEFT JOIN books b ON b.branch_id = d.branch_id AND b.bat_nbr = d.bat_nbr
  GROUP BY 1, 2)
SELECT r.branch_id, r.order_nbr, r.deadline, d.done,
  CASE WHEN d.done <= r.deadline THEN 'on_time'
       WHEN d.done > r.deadline THEN 'late'
       WHEN d.done IS NULL AND (SELECT max(lupd_datetime) FROM deliveries) > r.deadline THEN 'late' END AS on_time
FROM r LEFT JOIN d ON d.branch_id = r.branch_id AND d.order_nbr = r.order_nbr
