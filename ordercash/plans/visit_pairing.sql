-- Visits with check-in, check-out and the request taken within the visit window (+60 minutes).
WITH v AS (
  SELECT visit_id, min(branch_id) AS branch_id, min(slsper_id) AS slsper_id,
         arg_min(upper(trim(cust_id)), (update_time, upper(trim(cust_id)))) FILTER (WHERE cust_id IS NOT NULL) AS cust_id,
         min(update_time) FILTER (WHERE check_type = 'IO') AS check_in,
         max(update_time) FILTER (WHERE check_type = 'OO') AS check_out
  FROM checkins GROUP BY visit_id HAVING bool_or(check_type IN ('IO', 'OO'))),
w AS (
  SELECT *, CAST(coalesce(check_in, check_out) AS DATE) AS visit_date FROM v),
b AS (
  SELECT *, coalesce(check_in, CAST(visit_date AS TIMESTAMP)) AS lo,
         coalesce(check_out, CAST(visit_date AS TIMESTAMP) + INTERVAL 86399 SECOND) + INTERVAL 60 MINUTE AS hi FROM w),
m AS (
  SELECT b.visit_id, r.order_nbr
  FROM b JOIN requests r ON r.branch_id = b.branch_id AND r.slsper_id = b.slsper_id
    AND upper(trim(r.cust_id)) = b.cust_id AND r.crtd_datetime BETWEEN b.lo AND b.hi
  QUALIFY row_number() OVER (PARTITION BY b.visit_id ORDER BY r.crtd_datetime, r.order_nbr) = 1)
SELECT b.visit_id, b.branch_id, b.slsper_id, b.cust_id, b.visit_date, b.check_in, b.check_out, m.order_nbr
FROM b LEFT JOIN m USING (visit_id)
