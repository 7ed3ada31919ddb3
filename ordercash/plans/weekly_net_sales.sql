-- Net signed sales per branch, year and Sunday-based week.
WITH x AS (
  SELECT l.branch_id, i.order_nbr, i.order_date AS d, l.line_qty, l.free_item, l.before_vat_amount,
         CASE WHEN i.order_type IN ('IN', 'IO', 'EP', 'NP') THEN 1 ELSE -1 END AS sgn
  FROM invoice_lines l JOIN invoices i ON i.branch_id = l.branch_id AND i.order_nbr = l.order_nbr
  WHERE i.status = 'C' AND i.order_type IN ('IN', 'IO', 'EP', 'NP', 'CO', 'HK', 'IR'))
SELECT branch_id, CAST(year(d) AS INTEGER) AS year,
       CAST((dayofyear(d) + 7 - (dayofweek(d) + 1)) // 7 AS INTEGER) AS week,
       CAST(sum(CASE WHEN free_item THEN 0 ELSE sgn * before_vat_amount END) AS DECIMAL(18, 2)) AS net,
       CAST(sum(sgn * line_qty) AS DECIMAL(18, 4)) AS qty,
       count(DISTINCT order_nbr) AS invoices
FROM x GROUP BY 1, 2, 3
