-- Lot movements of lot-tracked items: sales issue stock (negative), cancellations and returns bring it back.
SELECT l.branch_id, l.site_id, l.order_nbr, l.line_ref, CAST(h.order_date AS DATE) AS doc_date, h.order_type,
       CASE WHEN h.order_type IN ('IN', 'IO', 'EP', 'NP') THEN 'sale'
            WHEN h.order_type IN ('CO', 'HK') THEN 'cancellation' ELSE 'customer_return' END AS movement,
       h.status, l.invt_id, p.stk_unit, t.lot_ser_nbr, t.exp_date,
       CAST(CASE WHEN h.order_type IN ('IN', 'IO', 'EP', 'NP') THEN -1 ELSE 1 END
            * coalesce(t.qty, l.line_qty) AS DECIMAL(18, 4)) AS qty,
       CAST(CASE WHEN l.free_item THEN 0 ELSE coalesce(t.qty, l.line_qty) * l.sls_price END AS DECIMAL(18, 2)) AS amount
FROM invoice_lines l
JOIN products p ON p.invt_id = l.invt_id AND p.lot_ser_track
JOIN invoices h ON h.branch_id = l.branch_id AND h.order_nbr = l.order_nbr
LEFT JOIN lots t ON t.branch_id = l.branch_id AND t.order_nbr = l.order_nbr AND t.om_line_ref = l.line_ref
WHERE h.order_type IN ('IN', 'IO', 'EP', 'NP', 'CO', 'HK', 'IR')
