-- Per released document: original, paid and balance, with the customer version at creation.
WITH d AS (
  SELECT *, CASE WHEN doc_type IN ('IN', 'DM', 'CS') THEN 1 WHEN doc_type IN ('CM', 'PP') THEN -1 ELSE 0 END AS sgn
  FROM ar_documents WHERE rlsed),
a AS (SELECT DISTINCT * FROM adjustments WHERE coalesce(trim(reversal), '') <> 'R'),
docs AS (
  SELECT d.*, CAST(d.sgn * d.orig_doc_amt AS DECIMAL(18, 2)) AS original,
         CAST(d.sgn * coalesce((
           SELECT sum(a.adj_amt) FROM a WHERE a.branch_id = d.branch_id AND (
             (a.adjd_bat_nbr = d.bat_nbr AND a.adjd_ref_nbr = d.ref_nbr)
             OR (d.doc_type IN ('CM', 'PP') AND a.adjg_bat_nbr = d.bat_nbr AND a.adjg_ref_nbr = d.ref_nbr))), 0)
           AS DECIMAL(18, 2)) AS paid
  FROM d WHERE d.sgn * d.orig_doc_amt <> 0)
SELECT x.branch_id, x.bat_nbr, x.ref_nbr, x.doc_type, x.doc_date, x.cust_id,
       nullif(trim(c.cust_name), '') AS cust_name, c.channel, x.original, x.paid,
       CAST(x.original - x.paid AS DECIMAL(18, 2)) AS balance
FROM docs x
LEFT JOIN customers c ON c.cust_id = x.cust_id AND c.valid_from <= x.crtd_datetime
  AND (c.valid_to IS NULL OR x.crtd_datetime <= c.valid_to)
QUALIFY row_number() OVER (PARTITION BY x.branch_id, x.bat_nbr, x.ref_nbr ORDER BY c.valid_from DESC NULLS LAST) = 1
