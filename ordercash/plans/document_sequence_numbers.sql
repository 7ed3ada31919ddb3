-- Dense rank of issued invoices over (date, order number) across all branches.
SELECT branch_id, order_nbr, CAST(order_date AS DATE) AS doc_date,
       dense_rank() OVER (ORDER BY CAST(order_date AS DATE), order_nbr) AS seq
FROM invoices WHERE status = 'C'
