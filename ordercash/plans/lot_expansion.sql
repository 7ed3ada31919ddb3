-- One row per invoice line and lot; lines without lots keep their quantity.
SELECT l.branch_id, l.order_nbr, l.line_ref, t.lot_ser_nbr, t.exp_date,
       CAST(CASE WHEN t.branch_id IS NULL THEN l.line_qty ELSE t.qty END AS DECIMAL(18, 4)) AS qty,
       CAST(CASE WHEN l.free_item THEN 0
                 ELSE (CASE WHEN t.branch_id IS NULL THEN l.line_qty ELSE t.qty END) * l.sls_price END
            AS DECIMAL(18, 2)) AS value
FROM invoice_lines l
LEFT JOIN lots t ON t.branch_id = l.branch_id AND t.order_nbr = l.order_nbr AND t.om_line_ref = l.line_ref
