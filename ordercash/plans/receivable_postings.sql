-- Postings and settlements of released documents summed per branch and customer.
WITH d AS (
  SELECT *, CASE WHEN doc_type IN ('IN', 'DM', 'CS') THEN 1 WHEN doc_type IN ('CM', 'PP') THEN -1 ELSE 0 END AS sgn
  FROM ar_documents WHERE rlsed),
a AS (SELECT DISTINCT * FROM adjustments WHERE coalesce(trim(reversal), '') <> 'R'),
paid AS (
  SELECT d.branch_id, d.bat_nbr, d.ref_nbr, a.adj_amt AS amt
  FROM a JOIN d ON d.branch_id = a.branch_id AND d.bat_nbr = a.adjd_bat_nbr AND d.ref_nbr = a.adjd_ref_nbr
  UNION ALL
  SELECT d.branch_id, d.bat_nbr, d.ref_nbr, -a.adj_amt
  FROM a JOIN d ON d.branch_id = a.branch_id AND d.bat_nbr = a.adjg_bat_nbr AND d.ref_nbr = a.adjg_ref_nbr
  WHERE d.doc_type IN ('CM', 'PP')),
per_doc AS (
  SELECT d.branch_id, d.cust_id, d.sgn * d.orig_doc_amt AS original,
         coalesce((SELECT sum(p.amt) FROM paid p WHERE p.branch_id = d.branch_id AND p.bat_nbr = d.bat_nbr
                   AND p.ref_nbr = d.ref_nbr), 0) AS paid
  FROM d)
SELECT branch_id, cust_id, CAST(sum(original) AS DECIMAL(18, 2)) AS original,
       CAST(sum(paid) AS DECIMAL(18, 2)) AS paid, CAST(sum(original) - sum(paid) AS DECIMAL(18, 2)) AS balance
FROM per_doc GROUP BY 1, 2
