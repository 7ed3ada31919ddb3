-- Delivery-team debts above 1,000 due by the latest document date, with the driver's last visit for the request,
-- the last two reasons collectors gave for missing money, and the collector's managers.
WITH d AS (
  SELECT d.*, i.payments_form, i.terms AS inv_terms
  FROM ar_documents d JOIN invoices i ON i.branch_id = d.branch_id AND i.ar_bat_nbr = d.bat_nbr AND i.ar_ref_nbr = d.ref_nbr
  WHERE d.doc_type = 'IN'
  QUALIFY row_number() OVER (PARTITION BY d.branch_id, d.bat_nbr, d.ref_nbr ORDER BY i.crtd_datetime DESC, i.order_nbr DESC) = 1),
dl AS (
  SELECT branch_id, order_nbr AS ord_nbr, max(lupd_datetime) FILTER (WHERE status = 'C') AS done,
         arg_max(slsper_id, (sequence, crtd_datetime, slsper_id)) AS driver
  FROM deliveries GROUP BY 1, 2),
due AS (
  SELECT d.*, dl.driver,
         CASE WHEN dl.done IS NOT NULL THEN CAST(CAST(dl.done AS DATE) + INTERVAL 1 DAY AS DATE)
              ELSE CAST(d.doc_date + INTERVAL 2 DAY AS DATE) END AS deadline
  FROM d LEFT JOIN dl ON dl.branch_id = d.branch_id AND dl.ord_nbr = d.ord_nbr
  WHERE d.doc_bal > 1000 AND d.payments_form IN ('B', 'C') AND upper(trim(d.inv_terms)) IN ('01', '03', 'O1')),
v AS (
  SELECT branch_id, order_nbr, crtd_datetime, slsper_id, note, distance_m FROM order_log WHERE log_type = 'DV'
  QUALIFY row_number() OVER (PARTITION BY branch_id, order_nbr
                             ORDER BY crtd_datetime DESC, slsper_id DESC NULLS LAST, note DESC NULLS LAST, distance_m DESC NULLS LAST) = 1),
c AS (
  SELECT *, row_number() OVER (PARTITION BY branch_id, ar_bat_nbr, ar_ref_nbr ORDER BY crtd_datetime DESC, reason_code DESC) AS n
  FROM order_log WHERE log_type = 'CR' AND trim(reason_code) <> ''),
m AS (
  SELECT l.slsper_id, l.sup_id, l.asm, l.rsm
  FROM invoice_lines l LEFT JOIN invoices i ON i.branch_id = l.branch_id AND i.order_nbr = l.order_nbr
  QUALIFY row_number() OVER (PARTITION BY l.slsper_id ORDER BY i.crtd_datetime DESC NULLS LAST, l.order_nbr DESC,
                             l.line_ref DESC) = 1)
SELECT due.branch_id, due.bat_nbr, due.ref_nbr, due.ord_nbr, upper(trim(due.cust_id)) AS cust_id, due.doc_date,
       due.doc_bal AS balance, due.deadline, due.slsper_id AS collector, due.driver, v.crtd_datetime AS last_visit_time,
       v.slsper_id AS last_visit_driver, v.note AS visit_note, v.distance_m AS visit_distance_m,
       l.reason_code AS latest_explanation, l.crtd_datetime AS latest_explained_at, p.reason_code AS previous_explanation,
       p.crtd_datetime AS previous_explained_at, m.sup_id, m.asm, m.rsm
FROM due
LEFT JOIN v ON v.branch_id = due.branch_id AND v.order_nbr = due.ord_nbr
LEFT JOIN c l ON l.branch_id = due.branch_id AND l.ar_bat_nbr = due.bat_nbr AND l.ar_ref_nbr = due.ref_nbr AND l.n = 1
LEFT JOIN c p ON p.branch_id = due.branch_id AND p.ar_bat_nbr = due.bat_nbr AND p.ar_ref_nbr = due.ref_nbr AND p.n = 2
LEFT JOIN m ON m.slsper_id = due.slsper_id
WHERE due.deadline <= (SELECT max(doc_date) FROM ar_documents)
