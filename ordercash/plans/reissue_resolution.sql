-- Effective sale invoices of each request: lowest status when numbers and statuses both vary.
WITH s AS (SELECT * FROM invoices WHERE order_type IN ('IN', 'IO', 'EP', 'NP')),
g AS (SELECT branch_id, orig_order_nbr, count(DISTINCT invc_nbr) AS n_nbr,
             count(DISTINCT status) AS n_status, min(status) AS low
      FROM s GROUP BY branch_id, orig_order_nbr)
SELECT s.branch_id, s.orig_order_nbr AS request_nbr, s.order_nbr, s.status, s.invc_nbr
FROM s JOIN g ON g.branch_id = s.branch_id AND g.orig_order_nbr IS NOT DISTINCT FROM s.orig_order_nbr
WHERE NOT (g.n_nbr > 1 AND g.n_status > 1) OR s.status = g.low
