-- Promised deadline from the ISO weekday (1 Monday .. 7 Sunday) and hour of creation.
SELECT branch_id, order_nbr, crtd_datetime AS created,
  CASE WHEN isodow(crtd_datetime) IN (1, 2, 3) OR (isodow(crtd_datetime) = 4 AND hour(crtd_datetime) < 12)
         THEN crtd_datetime + INTERVAL 36 HOUR
       WHEN isodow(crtd_datetime) = 4 OR (isodow(crtd_datetime) = 5 AND hour(crtd_datetime) < 12)
         THEN crtd_datetime + INTERVAL 72 HOUR
       WHEN isodow(crtd_datetime) = 5 OR (isodow(crtd_datetime) = 6 AND hour(crtd_datetime) < 12)
         THEN crtd_datetime + INTERVAL 84 HOUR
       ELSE CAST(CAST(crtd_datetime AS DATE) + CASE WHEN isodow(crtd_datetime) = 7 THEN 2 ELSE 3 END AS TIMESTAMP)
            + INTERVAL 12 HOUR END AS deadline
FROM requests
