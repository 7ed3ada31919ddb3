-- Replacement invoices take the date and request of the invoice they replace.
SELECT i.branch_id, i.order_nbr, i.sales_order_type,
       CAST(CASE WHEN o.order_nbr IS NOT NULL THEN o.order_date ELSE i.order_date END AS DATE) AS effective_date,
       CASE WHEN o.order_nbr IS NOT NULL THEN o.orig_order_nbr ELSE i.orig_order_nbr END AS request_nbr
FROM invoices i
LEFT JOIN invoices o
  ON i.sales_order_type = 'RP' AND o.branch_id = i.branch_id AND o.order_nbr = i.orig_order_nbr
