-- Net signed sales rolled up over month, branch and product class.
WITH x AS (
  SELECT CAST(date_trunc('month', i.order_date) AS DATE) AS month, l.branch_id, p.class_id,
         CASE WHEN i.order_type IN ('IN', 'IO', 'EP', 'NP') THEN 1 ELSE -1 END AS sgn,
         l.free_item, l.before_vat_amount, l.line_qty
  FROM invoice_lines l JOIN invoices i ON i.branch_id = l.branch_id AND i.order_nbr = l.order_nbr
  LEFT JOIN products p ON p.invt_id = l.invt_id
  WHERE i.status = 'C' AND i.order_type IN ('IN', 'IO', 'EP', 'NP', 'CO', 'HK', 'IR'))
SELECT CAST(CASE grouping(month, branch_id, class_id) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       month, branch_id, class_id,
       CAST(sum(CASE WHEN free_item THEN 0 ELSE sgn * before_vat_amount END) AS DECIMAL(18, 2)) AS net,
       CAST(sum(sgn * line_qty) AS DECIMAL(18, 4)) AS qty
FROM x GROUP BY ROLLUP (month, branch_id, class_id)
