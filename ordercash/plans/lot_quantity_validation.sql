-- Lines of lot-tracked items whose lots are missing or do not sum to the line quantity.
WITH s AS (SELECT branch_id, order_nbr, om_line_ref, sum(qty) AS lot_qty, count(*) AS lot_count
           FROM lots GROUP BY 1, 2, 3)
SELECT l.branch_id, l.order_nbr, l.line_ref, l.invt_id, l.line_qty,
       CAST(s.lot_qty AS DECIMAL(18, 4)) AS lot_qty, coalesce(s.lot_count, 0) AS lot_count,
       CASE WHEN s.lot_qty IS NULL THEN 'no_lot' ELSE 'mismatch' END AS problem
FROM invoice_lines l
JOIN products p ON p.invt_id = l.invt_id AND p.lot_ser_track
LEFT JOIN s ON s.branch_id = l.branch_id AND s.order_nbr = l.order_nbr AND s.om_line_ref = l.line_ref
WHERE s.lot_qty IS NULL OR s.lot_qty <> l.line_qty
