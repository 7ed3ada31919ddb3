-- Requests by invoice line and lot when invoiced by a live sale invoice, otherwise by request line.
WITH inv AS (
  SELECT i.branch_id, i.order_nbr AS invoice_nbr, i.orig_order_nbr AS request_nbr, i.status
  FROM invoices i JOIN requests r ON r.branch_id = i.branch_id AND r.order_nbr = i.orig_order_nbr
  WHERE i.order_type IN ('IN', 'IO', 'EP', 'NP') AND i.status <> 'V'),
il AS (
  SELECT inv.branch_id, inv.request_nbr, inv.invoice_nbr, l.line_ref, lt.lot_ser_nbr, inv.status, l.invt_id,
         CAST(coalesce(lt.qty, l.line_qty) AS DECIMAL(18, 4)) AS qty, l.sls_price, l.free_item,
         coalesce(l.tax_rate, 0) AS rate
  FROM inv JOIN invoice_lines l ON l.branch_id = inv.branch_id AND l.order_nbr = inv.invoice_nbr
  LEFT JOIN lots lt ON lt.branch_id = l.branch_id AND lt.order_nbr = l.order_nbr AND lt.om_line_ref = l.line_ref),
rl AS (
  SELECT r.branch_id, r.order_nbr AS request_nbr, CAST(NULL AS VARCHAR) AS invoice_nbr, l.line_ref,
         CAST(NULL AS VARCHAR) AS lot_ser_nbr, r.status, l.invt_id, CAST(l.line_qty AS DECIMAL(18, 4)) AS qty,
         l.sls_price, l.free_item, coalesce(TRY_CAST(nullif(regexp_extract(l.tax_id, '([0-9]+)', 1), '') AS INTEGER), 0) AS rate
  FROM requests r JOIN request_lines l ON l.branch_id = r.branch_id AND l.order_nbr = r.order_nbr
  WHERE NOT EXISTS (SELECT 1 FROM inv WHERE inv.branch_id = r.branch_id AND inv.request_nbr = r.order_nbr)),
x AS (
  SELECT *, 'invoice' AS source FROM il UNION ALL SELECT *, 'request' FROM rl),
y AS (
  SELECT *, CAST(CASE WHEN free_item THEN 0 ELSE qty * sls_price END AS DECIMAL(18, 2)) AS amount_after_vat FROM x)
SELECT branch_id, request_nbr, invoice_nbr, line_ref, lot_ser_nbr, source, status, invt_id, qty, amount_after_vat,
       CAST(round(amount_after_vat * 100 / (100 + rate), 0) AS DECIMAL(18, 2)) AS amount_before_vat
FROM y
