-- Requests NOT IN their branch's invoice request numbers (null-aware).
SELECT r.branch_id, r.order_nbr, r.status, r.order_date
FROM requests r
WHERE r.order_nbr NOT IN (SELECT i.orig_order_nbr FROM invoices i WHERE i.branch_id = r.branch_id)
