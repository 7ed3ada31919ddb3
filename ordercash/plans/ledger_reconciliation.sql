-- Issued invoices and receivable documents that disagree, with the first problem that applies.
WITH i AS (
  SELECT h.branch_id, h.ar_bat_nbr AS bat_nbr, h.ar_ref_nbr AS ref_nbr, h.order_nbr,
         coalesce((SELECT sum(after_vat_amount) FROM invoice_lines l
                   WHERE l.branch_id = h.branch_id AND l.order_nbr = h.order_nbr), 0) AS invoice_amt
  FROM invoices h WHERE h.status = 'C'),
a AS (SELECT DISTINCT * FROM adjustments WHERE coalesce(trim(reversal), '') <> 'R'),
s AS (
  SELECT d.branch_id, d.bat_nbr, d.ref_nbr, sum(a.adj_amt) AS amt
  FROM ar_documents d JOIN a ON a.branch_id = d.branch_id
   AND ((a.adjd_bat_nbr = d.bat_nbr AND a.adjd_ref_nbr = d.ref_nbr)
        OR (d.doc_type = 'CM' AND a.adjg_bat_nbr = d.bat_nbr AND a.adjg_ref_nbr = d.ref_nbr))
  GROUP BY 1, 2, 3),
d AS (
  SELECT d.branch_id, d.bat_nbr, d.ref_nbr, d.orig_doc_amt, coalesce(s.amt, 0) AS settled_amt, d.doc_bal
  FROM ar_documents d LEFT JOIN s USING (branch_id, bat_nbr, ref_nbr) WHERE d.doc_type IN ('IN', 'CS', 'CM')),
j AS (
  SELECT coalesce(i.branch_id, d.branch_id) AS branch_id, coalesce(i.bat_nbr, d.bat_nbr) AS bat_nbr,
         coalesce(i.ref_nbr, d.ref_nbr) AS ref_nbr, i.order_nbr, i.invoice_amt, d.orig_doc_amt, d.settled_amt, d.doc_bal,
         CASE WHEN d.bat_nbr IS NULL THEN 'no_document' WHEN i.order_nbr IS NULL THEN 'no_invoice'
              WHEN i.invoice_amt <> d.orig_doc_amt THEN 'amount'
              WHEN d.doc_bal <> d.orig_doc_amt - d.settled_amt THEN 'balance' END AS problem
  FROM i FULL JOIN d ON i.branch_id = d.branch_id AND i.bat_nbr = d.bat_nbr AND i.ref_nbr = d.ref_nbr)
SELECT * FROM j WHERE problem IS NOT NULL
