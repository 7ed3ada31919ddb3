-- Issued cancellations paired with the issued sale sharing invoice number and series.
SELECT s.branch_id, s.order_nbr AS sale_nbr, c.order_nbr AS cancel_nbr,
       CAST(s.order_date AS DATE) AS sale_date, CAST(c.order_date AS DATE) AS cancel_date,
       CASE WHEN CAST(s.order_date AS DATE) = CAST(c.order_date AS DATE) THEN 'exclude' ELSE 'return' END AS kind,
       CASE WHEN CAST(s.order_date AS DATE) = CAST(c.order_date AS DATE) THEN NULL
            ELSE CAST(c.order_date AS DATE) END AS return_date
FROM invoices s JOIN invoices c
  ON s.branch_id = c.branch_id AND s.invc_nbr = c.invc_nbr AND s.invc_note = c.invc_note
WHERE s.status = 'C' AND c.status = 'C'
  AND s.order_type IN ('IN', 'IO', 'EP', 'NP') AND c.order_type IN ('CO', 'HK')
