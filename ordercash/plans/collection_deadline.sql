-- Deadline of open delivery-team debts; the business date is the latest document date.
WITH j AS (
  SELECT d.branch_id, d.bat_nbr, d.ref_nbr, d.doc_date, max(v.lupd_datetime) AS last_done
  FROM ar_documents d
  JOIN invoices i ON i.branch_id = d.branch_id AND i.ar_bat_nbr = d.bat_nbr AND i.ar_ref_nbr = d.ref_nbr
                 AND upper(trim(i.terms)) IN ('01', '03', 'O1')
  LEFT JOIN deliveries v ON v.branch_id = i.branch_id AND v.order_nbr = i.orig_order_nbr AND v.status = 'C'
  WHERE d.doc_type = 'IN' AND d.doc_bal > 0
  GROUP BY 1, 2, 3, 4)
SELECT branch_id, bat_nbr, ref_nbr, CAST(last_done AS DATE) AS delivered,
       CASE WHEN last_done IS NOT NULL THEN CAST(CAST(last_done AS DATE) + INTERVAL 1 DAY AS DATE)
            ELSE CAST(doc_date + INTERVAL 2 DAY AS DATE) END AS deadline,
       CASE WHEN last_done IS NOT NULL THEN CAST(CAST(last_done AS DATE) + INTERVAL 1 DAY AS DATE)
            ELSE CAST(doc_date + INTERVAL 2 DAY AS DATE) END <= (SELECT max(doc_date) FROM ar_documents) AS is_due
FROM j
