-- Issued invoices without CO / EP documents that share an invoice with an IO document.
SELECT i.branch_id, i.order_nbr, i.order_type, i.order_date, i.invc_nbr, i.invc_note
FROM invoices i
WHERE i.status = 'C'
  AND NOT (i.order_type IN ('CO', 'EP') AND EXISTS (
        SELECT 1 FROM invoices o
        WHERE o.order_type = 'IO' AND o.branch_id = i.branch_id
          AND o.invc_nbr = i.invc_nbr AND o.invc_note = i.invc_note))
