-- Each issued sale invoice's document discount spread over its tax rates by value, remainder on the lowest rate.
WITH l AS (
  SELECT l.branch_id, l.order_nbr, coalesce(l.tax_rate, 0) AS tax_rate,
         CAST(l.line_qty * l.sls_price AS DECIMAL(18, 2)) AS value, coalesce(l.doc_disc_amt, 0) AS r
  FROM invoice_lines l JOIN invoices h ON h.branch_id = l.branch_id AND h.order_nbr = l.order_nbr
  WHERE h.status = 'C' AND h.order_type IN ('IN', 'IO', 'EP', 'NP')),
p AS (SELECT branch_id, order_nbr, tax_rate, sum(value) AS value, sum(r) AS r FROM l GROUP BY 1, 2, 3),
q AS (
  SELECT *, sum(r) OVER w AS reward, sum(value) OVER w AS total,
         row_number() OVER (PARTITION BY branch_id, order_nbr ORDER BY tax_rate) AS rn
  FROM p WINDOW w AS (PARTITION BY branch_id, order_nbr)),
s AS (
  SELECT *, CASE WHEN total = 0 THEN 0 ELSE round(reward * value / total, 0) END AS part FROM q),
u AS (SELECT *, reward - sum(part) OVER (PARTITION BY branch_id, order_nbr) AS rest FROM s)
SELECT branch_id, order_nbr, CAST(tax_rate AS DECIMAL(9, 4)) AS tax_rate, CAST(value AS DECIMAL(18, 2)) AS value,
       CAST(reward AS DECIMAL(18, 2)) AS reward,
       CAST(CASE WHEN rn = 1 THEN part + rest ELSE part END AS DECIMAL(18, 2)) AS allocated
FROM u WHERE reward <> 0
