-- Numbered invoices by line and lot, with VAT backed out and the request's status.
WITH x AS (
  SELECT h.branch_id, h.order_nbr, h.invc_nbr, h.invc_note, CAST(h.order_date AS DATE) AS invoice_date, h.order_type,
         h.status AS invoice_status, h.orig_order_nbr AS request_nbr, r.status AS order_status, h.cust_id, l.line_ref,
         l.invt_id, p.descr, p.stk_unit, t.lot_ser_nbr, t.exp_date,
         CAST(coalesce(t.qty, l.line_qty) AS DECIMAL(18, 4)) AS qty,
         CAST(coalesce(l.tax_rate, 0) AS DECIMAL(9, 4)) AS vat_rate,
         CAST(CASE WHEN l.free_item THEN 0 ELSE coalesce(t.qty, l.line_qty) * l.sls_price END AS DECIMAL(18, 2)) AS gross
  FROM invoices h
  JOIN invoice_lines l ON l.branch_id = h.branch_id AND l.order_nbr = h.order_nbr
  LEFT JOIN lots t ON t.branch_id = l.branch_id AND t.order_nbr = l.order_nbr AND t.om_line_ref = l.line_ref
  LEFT JOIN requests r ON r.branch_id = h.branch_id AND r.order_nbr = h.orig_order_nbr
  LEFT JOIN products p ON p.invt_id = l.invt_id
  WHERE h.invc_nbr IS NOT NULL)
SELECT *, CAST(round(gross * 100 / (100 + vat_rate), 0) AS DECIMAL(18, 2)) AS net,
       CAST(gross - CAST(round(gross * 100 / (100 + vat_rate), 0) AS DECIMAL(18, 2)) AS DECIMAL(18, 2)) AS vat
FROM x
