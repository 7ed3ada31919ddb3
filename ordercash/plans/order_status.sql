-- One fulfilment status per request by the first matching rule.
WITH inv AS (
  SELECT branch_id, orig_order_nbr AS order_nbr, status, invc_nbr, invc_note
  FROM invoices WHERE order_type IN ('IN', 'IO', 'EP', 'NP')),
canc AS (SELECT DISTINCT branch_id, invc_nbr, invc_note FROM invoices WHERE order_type IN ('CO', 'HK') AND status = 'C'),
flags AS (
  SELECT i.branch_id, i.order_nbr, bool_or(i.status = 'V') AS any_void, bool_or(i.status = 'C') AS any_issued,
         bool_or(i.status = 'C' AND c.branch_id IS NOT NULL) AS any_cancelled
  FROM inv i LEFT JOIN canc c ON c.branch_id = i.branch_id AND c.invc_nbr = i.invc_nbr AND c.invc_note = i.invc_note
  GROUP BY 1, 2),
last AS (
  SELECT d.branch_id, d.order_nbr, d.status AS dstatus, b.status AS bstatus, b.delivery_unit
  FROM deliveries d LEFT JOIN books b ON b.branch_id = d.branch_id AND b.bat_nbr = d.bat_nbr
  QUALIFY row_number() OVER (PARTITION BY d.branch_id, d.order_nbr
                             ORDER BY b.crtd_datetime DESC NULLS LAST, d.sequence DESC, d.bat_nbr DESC) = 1)
SELECT r.branch_id, r.order_nbr,
  CASE WHEN r.status IN ('E', 'X') THEN 'closed'
       WHEN coalesce(f.any_void, false) OR (coalesce(f.any_cancelled, false) AND l.dstatus IS NULL) THEN 'cancelled'
       WHEN coalesce(f.any_issued, false) AND l.bstatus = 'C' THEN
         CASE WHEN l.dstatus = 'C' OR (l.delivery_unit = 'TP' AND r.status = 'C') THEN 'delivered'
              WHEN l.dstatus = 'E' THEN 'abandoned'
              WHEN l.dstatus IN ('A', 'D', 'R') THEN 'picked_up'
              ELSE 'book_closed' END
       WHEN coalesce(f.any_issued, false) THEN 'invoiced'
       WHEN r.status = 'C' THEN 'approved'
       ELSE 'new' END AS order_status
FROM requests r
LEFT JOIN flags f ON f.branch_id = r.branch_id AND f.order_nbr = r.order_nbr
LEFT JOIN last l ON l.branch_id = r.branch_id AND l.order_nbr = r.order_nbr
