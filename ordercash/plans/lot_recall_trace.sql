-- Per item, lot and customer: quantity shipped, returned and still out, with contact details.
WITH h AS (
  SELECT * FROM invoices i WHERE status = 'C' AND NOT EXISTS (
    SELECT 1 FROM invoices r WHERE r.status = 'C' AND r.sales_order_type = 'RP' AND r.branch_id = i.branch_id
     AND r.orig_order_nbr = i.order_nbr)),
c AS (SELECT upper(trim(cust_id)) AS cust_id, cust_name, phone FROM customers WHERE valid_to IS NULL
      QUALIFY row_number() OVER (PARTITION BY upper(trim(cust_id)) ORDER BY valid_from DESC) = 1),
q AS (
  SELECT l.invt_id, t.lot_ser_nbr, upper(trim(h.cust_id)) AS cust_id, CAST(h.order_date AS DATE) AS day,
         CASE WHEN h.order_type IN ('IN', 'IO', 'EP', 'NP') THEN t.qty END AS sold,
         CASE WHEN h.order_type IN ('CO', 'HK', 'IR') THEN t.qty END AS back
  FROM lots t JOIN h USING (branch_id, order_nbr)
  JOIN invoice_lines l ON l.branch_id = t.branch_id AND l.order_nbr = t.order_nbr AND l.line_ref = t.om_line_ref)
SELECT q.invt_id, q.lot_ser_nbr, q.cust_id, any_value(c.cust_name) AS cust_name, any_value(c.phone) AS phone,
       coalesce(sum(sold), 0) AS shipped, coalesce(sum(back), 0) AS returned,
       coalesce(sum(sold), 0) - coalesce(sum(back), 0) AS outstanding,
       min(day) FILTER (WHERE sold IS NOT NULL) AS first_shipped, max(day) FILTER (WHERE sold IS NOT NULL) AS last_shipped
FROM q LEFT JOIN c USING (cust_id) GROUP BY 1, 2, 3
