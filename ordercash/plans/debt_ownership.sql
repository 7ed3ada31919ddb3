-- Owning team per invoice receivable from the latest invoice's payment form and terms.
WITH j AS (
  SELECT d.branch_id, d.bat_nbr, d.ref_nbr, d.slsper_id, i.order_nbr, i.payments_form, i.terms
  FROM ar_documents d JOIN invoices i
    ON i.branch_id = d.branch_id AND i.ar_bat_nbr = d.bat_nbr AND i.ar_ref_nbr = d.ref_nbr
  WHERE d.doc_type IN ('IN', 'CS')
  QUALIFY row_number() OVER (PARTITION BY d.branch_id, d.bat_nbr, d.ref_nbr
                             ORDER BY i.crtd_datetime DESC, i.order_nbr DESC) = 1)
SELECT branch_id, bat_nbr, ref_nbr, order_nbr,
       CASE WHEN payments_form IN ('B', 'C') AND upper(trim(terms)) IN ('01', '03', 'O1') THEN 'MDS' ELSE 'CS' END AS owner,
       slsper_id AS collector
FROM j
