-- Rows and gross value per day of the sell-out mart rebuilt over the whole history.
SELECT doc_date, count(*) AS rows, CAST(sum(gross_value) AS DECIMAL(18, 2)) AS gross_value FROM (
WITH inv AS (SELECT * FROM invoices WHERE status = 'C'),
same_day AS (
  SELECT s.branch_id, s.order_nbr AS sale_nbr, c.order_nbr AS cancel_nbr
  FROM inv s JOIN inv c
    ON s.branch_id = c.branch_id AND s.invc_nbr = c.invc_nbr AND s.invc_note = c.invc_note
  WHERE s.order_type IN ('IN', 'IO', 'EP', 'NP') AND c.order_type IN ('CO', 'HK')
    AND CAST(s.order_date AS DATE) = CAST(c.order_date AS DATE)),
dropped AS (
  SELECT branch_id, sale_nbr AS order_nbr FROM same_day
  UNION SELECT branch_id, cancel_nbr FROM same_day),
heads AS (
  SELECT i.branch_id, i.order_nbr, i.order_type, i.cust_id,
         CASE WHEN i.order_type IN ('IN', 'IO', 'EP', 'NP') THEN 1 ELSE -1 END AS sgn,
         CAST(CASE WHEN o.order_nbr IS NOT NULL THEN o.order_date ELSE i.order_date END AS DATE) AS doc_date
  FROM inv i
  LEFT JOIN invoices o
    ON i.sales_order_type = 'RP' AND o.branch_id = i.branch_id AND o.order_nbr = i.orig_order_nbr
  WHERE i.order_type IN ('IN', 'IO', 'EP', 'NP', 'CO', 'HK', 'IR')
    AND NOT EXISTS (SELECT 1 FROM dropped d WHERE d.branch_id = i.branch_id AND d.order_nbr = i.order_nbr)),
rows AS (
  SELECT l.branch_id, l.order_nbr, l.line_ref, t.lot_ser_nbr, h.doc_date, h.order_type, l.invt_id,
         h.cust_id, l.free_item, l.sls_price, l.before_vat_price,
         CAST(h.sgn * CASE WHEN t.branch_id IS NULL THEN l.line_qty ELSE t.qty END AS DECIMAL(18, 4)) AS qty
  FROM invoice_lines l
  JOIN heads h ON h.branch_id = l.branch_id AND h.order_nbr = l.order_nbr
  LEFT JOIN lots t ON t.branch_id = l.branch_id AND t.order_nbr = l.order_nbr AND t.om_line_ref = l.line_ref)
SELECT r.branch_id, r.order_nbr, r.line_ref, r.lot_ser_nbr, r.doc_date, r.order_type, r.invt_id,
       p.class_id, r.cust_id, r.qty,
       CASE WHEN r.free_item THEN 0 ELSE CAST(r.qty * r.sls_price AS DECIMAL(18, 2)) END AS gross_value,
       CASE WHEN r.free_item THEN 0 ELSE CAST(r.qty * r.before_vat_price AS DECIMAL(18, 2)) END AS net_value
FROM rows r LEFT JOIN products p ON p.invt_id = r.invt_id
) s GROUP BY doc_date
