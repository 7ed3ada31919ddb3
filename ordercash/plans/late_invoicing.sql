-- Sale invoices keyed two or more calendar days after their request's approval.
SELECT i.branch_id, i.order_nbr, r.order_nbr AS request_nbr, r.approve_datetime AS approved,
       i.crtd_datetime AS keyed,
       CAST(date_diff('day', CAST(r.approve_datetime AS DATE), CAST(i.crtd_datetime AS DATE)) AS INTEGER) AS days
FROM invoices i JOIN requests r ON r.branch_id = i.branch_id AND r.order_nbr = i.orig_order_nbr
WHERE i.order_type IN ('IN', 'IO', 'EP', 'NP') AND r.approve_datetime IS NOT NULL
  AND date_diff('day', CAST(r.approve_datetime AS DATE), CAST(i.crtd_datetime AS DATE)) >= 2
