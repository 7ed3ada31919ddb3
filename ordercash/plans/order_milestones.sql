-- Stage times and minutes of approved, invoiced and finished requests.
WITH inv AS (
  SELECT r.branch_id, r.order_nbr, min(i.crtd_datetime) AS invoiced
  FROM requests r JOIN invoices i ON i.branch_id = r.branch_id AND i.orig_order_nbr = r.order_nbr
  WHERE i.status = 'C' AND i.order_type IN ('IN', 'IO', 'EP', 'NP') AND r.approve_datetime IS NOT NULL
    AND i.crtd_datetime >= r.approve_datetime
  GROUP BY 1, 2),
fin AS (
  SELECT d.branch_id, d.order_nbr, b.issue_date AS booked, b.approve_date AS closed,
         CASE WHEN d.status = 'C' THEN d.lupd_datetime END AS delivered, b.delivery_unit
  FROM deliveries d LEFT JOIN books b ON b.branch_id = d.branch_id AND b.bat_nbr = d.bat_nbr
  WHERE d.status = 'C' OR (b.status = 'C' AND b.delivery_unit = 'TP')
  QUALIFY row_number() OVER (PARTITION BY d.branch_id, d.order_nbr ORDER BY d.status = 'C' DESC,
      coalesce(b.status = 'C' AND b.delivery_unit = 'TP', false) DESC, b.crtd_datetime DESC NULLS LAST,
      d.sequence DESC, d.bat_nbr DESC) = 1),
m AS (
  SELECT r.branch_id, r.order_nbr, r.crtd_datetime AS created, r.approve_datetime AS approved, inv.invoiced,
         fin.booked, fin.closed, fin.delivered, fin.delivery_unit
  FROM requests r JOIN inv ON inv.branch_id = r.branch_id AND inv.order_nbr = r.order_nbr
  JOIN fin ON fin.branch_id = r.branch_id AND fin.order_nbr = r.order_nbr)
SELECT branch_id, order_nbr, created, approved, invoiced, booked, closed, delivered,
       date_diff('minute', created, approved) AS approve_min, date_diff('minute', approved, invoiced) AS invoice_min,
       date_diff('minute', invoiced, booked) AS book_min, date_diff('minute', booked, closed) AS close_min,
       date_diff('minute', closed, delivered) AS deliver_min,
       date_diff('minute', created, CASE WHEN delivery_unit = 'TP' THEN closed ELSE delivered END) AS total_min,
       CAST(floor(date_diff('minute', created, CASE WHEN delivery_unit = 'TP' THEN closed ELSE delivered END) / 60) AS BIGINT)::VARCHAR
         || ':' || lpad(CAST(date_diff('minute', created, CASE WHEN delivery_unit = 'TP' THEN closed ELSE delivered END) % 60 AS VARCHAR), 2, '0')
         AS total_hhmm
FROM m
