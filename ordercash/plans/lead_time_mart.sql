-- Request x line x lot mart: status, milestones as far as reached with stage hours, SLA deadline and result
-- (clock: latest delivery update), last error, the visit the request was taken in
-- with its first note, and the programmes that list the invoice line.
WITH st AS (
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
),
sla AS (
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
),
vp AS (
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
),
db AS (
  SELECT d.*, b.status AS book_status, b.delivery_unit AS book_unit, b.issue_date AS book_issued,
         b.approve_date AS book_closed_at, b.crtd_datetime AS book_created
  FROM deliveries d LEFT JOIN books b ON b.branch_id = d.branch_id AND b.bat_nbr = d.bat_nbr),
last AS (
  SELECT branch_id, order_nbr, book_status, book_unit, book_issued, book_closed_at FROM db
  QUALIFY row_number() OVER (PARTITION BY branch_id, order_nbr
                             ORDER BY book_created DESC NULLS LAST, sequence DESC, bat_nbr DESC) = 1),
agg AS (
  SELECT branch_id, order_nbr, min(lupd_datetime) FILTER (WHERE status = 'C') AS delivered_at,
         min(book_closed_at) FILTER (WHERE book_status = 'C' AND book_unit = 'TP') AS handed_at
  FROM db GROUP BY 1, 2),
err AS (
  SELECT branch_id, order_nbr, max(crtd_datetime) AS last_error_at, arg_max(note, (crtd_datetime, note)) AS last_error
  FROM order_log WHERE log_type = 'ER' AND trim(note) <> '' GROUP BY 1, 2),
pr AS (
  SELECT branch_id, order_nbr AS invoice_nbr, line_ref AS invoice_line_ref,
         array_to_string(list_sort(list_distinct(list(family))), '+') AS promotions,
         array_to_string(list_sort(list_distinct(list(programme_id))), ',') AS programmes
  FROM (SELECT branch_id, order_nbr, family, programme_id, unnest(line_refs) AS line_ref FROM invoice_discounts) GROUP BY 1, 2, 3),
inv AS (
  SELECT r.branch_id, r.order_nbr, min(i.crtd_datetime) AS invoiced
  FROM requests r JOIN invoices i ON i.branch_id = r.branch_id AND i.orig_order_nbr = r.order_nbr
  WHERE i.status = 'C' AND i.order_type IN ('IN', 'IO', 'EP', 'NP') AND r.approve_datetime IS NOT NULL
    AND i.crtd_datetime >= r.approve_datetime
  GROUP BY 1, 2),
notes AS (
  SELECT visit_id, arg_min(note, (update_time, note)) AS note FROM checkins WHERE trim(note) <> '' GROUP BY 1),
vis AS (
  SELECT vp.branch_id, vp.order_nbr, vp.visit_id, notes.note FROM vp LEFT JOIN notes USING (visit_id)
  WHERE vp.order_nbr IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vp.branch_id, vp.order_nbr
                             ORDER BY vp.check_in ASC NULLS FIRST, vp.visit_id, notes.note NULLS FIRST) = 1),
f AS (
  SELECT r.branch_id, r.order_nbr, r.cust_id, r.slsper_id, r.order_type, r.crtd_datetime AS created,
         r.approve_datetime AS approved, CAST(r.order_date AS DATE) AS order_day, sla.deadline, st.order_status,
         inv.invoiced, last.book_issued AS booked,
         CASE WHEN last.book_status = 'C' THEN last.book_closed_at END AS closed,
         agg.delivered_at AS delivered, last.book_unit AS delivery_unit,
         coalesce(agg.delivered_at, agg.handed_at) AS done,
         err.last_error, err.last_error_at,
         vis.visit_id, vis.note AS visit_note
  FROM requests r
  LEFT JOIN sla USING (branch_id, order_nbr) LEFT JOIN st USING (branch_id, order_nbr)
  LEFT JOIN inv USING (branch_id, order_nbr) LEFT JOIN last USING (branch_id, order_nbr)
  LEFT JOIN agg USING (branch_id, order_nbr) LEFT JOIN err USING (branch_id, order_nbr)
  LEFT JOIN vis USING (branch_id, order_nbr)),
facts AS (
  SELECT f.*,
         round(date_diff('minute', created, approved) / 60.0, 2) AS approve_hours,
         round(date_diff('minute', approved, invoiced) / 60.0, 2) AS invoice_hours,
         round(date_diff('minute', invoiced, booked) / 60.0, 2) AS book_hours,
         round(date_diff('minute', booked, closed) / 60.0, 2) AS close_hours,
         round(date_diff('minute', closed, delivered) / 60.0, 2) AS deliver_hours,
         round(date_diff('minute', created, CASE WHEN delivery_unit = 'TP' THEN closed ELSE delivered END) / 60.0, 2)
           AS total_hours,
         CASE WHEN done <= deadline THEN 'on_time' WHEN done > deadline THEN 'late'
              WHEN done IS NULL AND (SELECT max(lupd_datetime) FROM deliveries) > deadline THEN 'late' END AS on_time
  FROM f),
il AS (
  SELECT l.branch_id, l.orig_order_nbr AS request_nbr, l.invt_id, l.original_line_ref AS line_ref,
         l.order_nbr AS invoice_nbr, l.line_ref AS invoice_line_ref, l.line_qty AS invoiced_qty
  FROM invoice_lines l JOIN invoices h ON h.branch_id = l.branch_id AND h.order_nbr = l.order_nbr
  WHERE h.status = 'C' AND h.order_type IN ('IN', 'IO', 'EP', 'NP')),
lines AS (
  SELECT rl.branch_id, rl.order_nbr, rl.line_ref, rl.invt_id, rl.free_item, rl.line_qty AS requested_qty,
         il.invoice_nbr, il.invoice_line_ref, t.lot_ser_nbr, t.exp_date,
         CAST(coalesce(t.qty, il.invoiced_qty, rl.line_qty) AS DECIMAL(18, 4)) AS qty,
         pr.promotions, pr.programmes
  FROM request_lines rl
  LEFT JOIN il ON il.branch_id = rl.branch_id AND il.request_nbr = rl.order_nbr AND il.invt_id = rl.invt_id
              AND il.line_ref = rl.line_ref
  LEFT JOIN pr ON pr.branch_id = rl.branch_id AND pr.invoice_nbr = il.invoice_nbr AND pr.invoice_line_ref = il.invoice_line_ref
  LEFT JOIN lots t ON t.branch_id = rl.branch_id AND t.order_nbr = il.invoice_nbr AND t.om_line_ref = il.invoice_line_ref
  WHERE EXISTS (SELECT 1 FROM requests r WHERE r.branch_id = rl.branch_id AND r.order_nbr = rl.order_nbr))
SELECT lines.*, facts.* EXCLUDE (branch_id, order_nbr)
FROM lines JOIN facts USING (branch_id, order_nbr)
