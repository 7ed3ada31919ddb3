-- Request lines per open fulfilment stage; a line may sit in several stages.
WITH b AS (
  SELECT d.branch_id, d.order_nbr, bool_or(k.status = 'H') AS open_book,
         bool_or(k.status = 'C' AND k.delivery_unit = 'TP') AS carrier_closed
  FROM deliveries d LEFT JOIN books k ON k.branch_id = d.branch_id AND k.bat_nbr = d.bat_nbr
  GROUP BY 1, 2),
s AS (
  SELECT r.branch_id, r.order_nbr, 'pending' AS stage FROM requests r WHERE r.status = 'H'
  UNION ALL SELECT r.branch_id, r.order_nbr, 'not_approved' FROM requests r WHERE r.status NOT IN ('C', 'E', 'X')
  UNION ALL SELECT r.branch_id, r.order_nbr, 'no_book' FROM requests r
    WHERE r.status = 'C' AND NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.branch_id = r.branch_id AND d.order_nbr = r.order_nbr)
  UNION ALL SELECT r.branch_id, r.order_nbr, 'open_book' FROM requests r
    JOIN b ON b.branch_id = r.branch_id AND b.order_nbr = r.order_nbr WHERE r.status = 'C' AND b.open_book
  UNION ALL SELECT r.branch_id, r.order_nbr, 'carrier_closed' FROM requests r
    JOIN b ON b.branch_id = r.branch_id AND b.order_nbr = r.order_nbr WHERE r.status NOT IN ('E', 'X') AND b.carrier_closed)
SELECT l.branch_id, l.order_nbr, l.line_ref, s.stage, l.invt_id, l.line_qty AS qty
FROM s JOIN request_lines l ON l.branch_id = s.branch_id AND l.order_nbr = s.order_nbr
