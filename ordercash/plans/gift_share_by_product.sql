-- Share of issued sales quantity given as free goods, per branch, item and month.
SELECT l.branch_id, l.invt_id, CAST(date_trunc('month', i.order_date) AS DATE) AS month,
       CAST(sum(l.line_qty) AS DECIMAL(18, 4)) AS qty,
       CAST(sum(CASE WHEN l.free_item THEN l.line_qty ELSE 0 END) AS DECIMAL(18, 4)) AS free_qty,
       CASE WHEN sum(l.line_qty) = 0 THEN NULL
            ELSE CAST(sum(CASE WHEN l.free_item THEN l.line_qty ELSE 0 END) AS DOUBLE) / CAST(sum(l.line_qty) AS DOUBLE) END AS share
FROM invoice_lines l JOIN invoices i ON i.branch_id = l.branch_id AND i.order_nbr = l.order_nbr
WHERE i.status = 'C' AND i.order_type IN ('IN', 'IO', 'EP', 'NP')
GROUP BY 1, 2, 3
