-- Customers by month of their first purchase: who still buys in each later month, and for how much.
WITH p AS (
  SELECT branch_id, order_nbr, upper(trim(cust_id)) AS cust_id, CAST(date_trunc('month', order_date) AS DATE) AS m
  FROM invoices WHERE status = 'C' AND order_type IN ('IN', 'IO', 'EP', 'NP')),
f AS (SELECT cust_id, min(m) AS cohort FROM p GROUP BY 1),
g AS (
  SELECT cohort, customers, CAST(unnest(generate_series(0, date_diff('month', cohort, (SELECT max(m) FROM p)))) AS INT) AS months_since
  FROM (SELECT cohort, count(*) AS customers FROM f GROUP BY 1)),
b AS (
  SELECT cohort, date_diff('month', cohort, m) AS months_since, count(DISTINCT p.cust_id) AS active,
         sum(CASE WHEN l.free_item THEN 0 ELSE l.before_vat_amount END) AS sales
  FROM p JOIN f USING (cust_id) LEFT JOIN invoice_lines l USING (branch_id, order_nbr) GROUP BY 1, 2)
SELECT g.cohort, g.months_since, g.customers, coalesce(b.active, 0) AS active, coalesce(b.active, 0) / g.customers AS retention,
       CAST(coalesce(b.sales, 0) AS DECIMAL(18, 2)) AS sales
FROM g LEFT JOIN b USING (cohort, months_since)
