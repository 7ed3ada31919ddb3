-- Request lines overridden by matching lines of issued sale invoices.
WITH m AS (
  SELECT l.branch_id, l.orig_order_nbr, l.invt_id, l.original_line_ref,
         sum(l.line_qty) AS q, sum(l.after_vat_amount) AS a, sum(l.disc_amt) AS d
  FROM invoice_lines l
  WHERE EXISTS (SELECT 1 FROM invoices i WHERE i.branch_id = l.branch_id AND i.order_nbr = l.order_nbr
                AND i.status = 'C' AND i.order_type IN ('IN', 'IO', 'EP', 'NP'))
  GROUP BY ALL)
SELECT r.branch_id, r.order_nbr, r.line_ref, r.invt_id, m.q IS NOT NULL AS invoiced,
       CAST(coalesce(m.q, r.line_qty) AS DECIMAL(18, 4)) AS qty,
       CAST(CASE WHEN m.q IS NULL THEN r.after_vat_amount ELSE m.a END AS DECIMAL(18, 2)) AS after_vat_amount,
       CAST(CASE WHEN m.q IS NULL THEN 0 ELSE m.d END AS DECIMAL(18, 2)) AS disc_amt,
       CAST(r.line_qty - coalesce(m.q, r.line_qty) AS DECIMAL(18, 4)) AS qty_gap
FROM request_lines r
LEFT JOIN m ON m.branch_id = r.branch_id AND m.orig_order_nbr = r.order_nbr
           AND m.invt_id = r.invt_id AND m.original_line_ref = r.line_ref
