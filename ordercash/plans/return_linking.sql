-- Issued returns and cancellations with the sale they reverse.
SELECT r.branch_id, r.order_nbr AS return_nbr, r.order_type AS return_type,
       s.order_nbr AS sale_nbr, s.orig_order_nbr AS request_nbr,
       date_diff('day', CAST(s.order_date AS DATE), CAST(r.order_date AS DATE)) AS lag_days
FROM invoices r
LEFT JOIN invoices s
  ON s.branch_id = r.branch_id AND s.order_type IN ('IN', 'IO', 'EP', 'NP')
 AND ((r.order_type = 'IR' AND s.order_nbr = r.orig_order_nbr)
   OR (r.order_type IN ('CO', 'HK') AND s.status = 'C'
       AND s.invc_nbr = r.invc_nbr AND s.invc_note = r.invc_note))
WHERE r.status = 'C' AND r.order_type IN ('IR', 'CO', 'HK')
