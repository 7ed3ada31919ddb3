-- Lot quantity sold close to or past expiry, per branch, item and month of sale.
WITH x AS (
  SELECT l.branch_id, l.invt_id, CAST(date_trunc('month', i.order_date) AS DATE) AS month, t.qty, t.exp_date,
         date_diff('day', CAST(i.order_date AS DATE), t.exp_date) AS days_left
  FROM lots t
  JOIN invoice_lines l ON l.branch_id = t.branch_id AND l.order_nbr = t.order_nbr AND l.line_ref = t.om_line_ref
  JOIN invoices i ON i.branch_id = l.branch_id AND i.order_nbr = l.order_nbr
  WHERE i.status = 'C' AND i.order_type IN ('IN', 'IO', 'EP', 'NP'))
SELECT branch_id, invt_id, month,
       CAST(sum(qty) AS DECIMAL(18, 4)) AS qty,
       CAST(sum(CASE WHEN days_left < 180 THEN qty ELSE 0 END) AS DECIMAL(18, 4)) AS short_qty,
       CAST(sum(CASE WHEN days_left < 0 THEN qty ELSE 0 END) AS DECIMAL(18, 4)) AS expired_qty,
       CAST(sum(CASE WHEN exp_date IS NULL THEN qty ELSE 0 END) AS DECIMAL(18, 4)) AS unknown_qty
FROM x GROUP BY 1, 2, 3
