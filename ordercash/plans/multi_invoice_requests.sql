-- Requests with more than one distinct invoice number among their sale invoices.
SELECT branch_id, orig_order_nbr AS request_nbr, count(DISTINCT invc_nbr) AS invoice_numbers,
       count(DISTINCT status) AS statuses, count(*) AS invoices
FROM invoices WHERE order_type IN ('IN', 'IO', 'EP', 'NP')
GROUP BY branch_id, orig_order_nbr
HAVING count(DISTINCT invc_nbr) > 1
