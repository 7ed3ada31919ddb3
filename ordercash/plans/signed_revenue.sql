-- Signed quantity and value of each line of an issued invoice.
SELECT l.branch_id, l.order_nbr, l.line_ref, i.order_type, s.sgn AS sign,
       CAST(s.sgn * l.line_qty AS DECIMAL(18, 4)) AS signed_qty,
       CAST(CASE WHEN l.free_item THEN 0 ELSE s.sgn * l.after_vat_amount END AS DECIMAL(18, 2)) AS signed_value
FROM invoice_lines l
JOIN invoices i ON i.branch_id = l.branch_id AND i.order_nbr = l.order_nbr AND i.status = 'C'
CROSS JOIN LATERAL (SELECT CASE WHEN i.order_type IN ('IN', 'IO', 'EP', 'NP') THEN 1
                                WHEN i.order_type IN ('CO', 'HK', 'IR') THEN -1 ELSE 0 END AS sgn) s
