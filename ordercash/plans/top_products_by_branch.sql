-- Ten items with the highest net signed sales per branch and month.
WITH x AS (
  SELECT l.branch_id, CAST(date_trunc('month', i.order_date) AS DATE) AS month, l.invt_id,
         CAST(sum(CASE WHEN l.free_item THEN 0
                       ELSE (CASE WHEN i.order_type IN ('IN', 'IO', 'EP', 'NP') THEN 1 ELSE -1 END)
                            * l.before_vat_amount END) AS DECIMAL(18, 2)) AS net
  FROM invoice_lines l JOIN invoices i ON i.branch_id = l.branch_id AND i.order_nbr = l.order_nbr
  WHERE i.status = 'C' AND i.order_type IN ('IN', 'IO', 'EP', 'NP', 'CO', 'HK', 'IR')
  GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY branch_id, month ORDER BY net DESC, invt_id) AS INTEGER) AS rank FROM x)
SELECT branch_id, month, rank, invt_id, net FROM r WHERE rank <= 10
