-- Opening balance at 2022-01-01, then every released document with the running balance.
WITH d AS (
  SELECT branch_id, upper(trim(cust_id)) AS cust_id, doc_type, doc_date, bat_nbr, ref_nbr,
         CASE WHEN doc_type IN ('IN', 'DM', 'CS') THEN orig_doc_amt ELSE -orig_doc_amt END AS amount
  FROM ar_documents WHERE rlsed AND doc_type IN ('IN', 'DM', 'CS', 'CM', 'PP')),
r AS (
  SELECT branch_id, cust_id, 0 AS line_no, DATE '2022-01-01' AS doc_date, 'OPENING' AS doc_type, NULL AS bat_nbr,
         NULL AS ref_nbr, sum(amount) AS amount
  FROM d WHERE doc_date < DATE '2022-01-01' GROUP BY 1, 2
  UNION ALL
  SELECT branch_id, cust_id, row_number() OVER (PARTITION BY branch_id, cust_id ORDER BY doc_date, bat_nbr, ref_nbr),
         doc_date, doc_type, bat_nbr, ref_nbr, amount
  FROM d WHERE doc_date >= DATE '2022-01-01')
SELECT *, sum(amount) OVER (PARTITION BY branch_id, cust_id ORDER BY line_no) AS balance FROM r
