-- Applied amount, documents, listed and confirmed dates per payment; account 711, void batches and reversals ignored.
WITH a AS (
  SELECT branch_id, bat_nbr, adjd_bat_nbr, adjd_ref_nbr, adjg_bat_nbr, adjg_ref_nbr, sum(adj_amt) AS header_amt,
         min(crtd_datetime) AS created, max(adjg_doc_date) AS paid_on
  FROM (SELECT DISTINCT * FROM adjustments WHERE coalesce(trim(reversal), '') <> 'R') GROUP BY ALL),
p AS (SELECT *, batch_status <> 'V' AND account_id IS DISTINCT FROM '711' AS counts FROM payment_details),
x AS (
  SELECT a.*, (SELECT count(*) FROM p WHERE p.branch_id = a.branch_id AND p.bat_nbr = a.bat_nbr
                 AND p.adjd_bat_nbr = a.adjd_bat_nbr AND p.adjd_ref_nbr = a.adjd_ref_nbr
                 AND p.adjg_bat_nbr = a.adjg_bat_nbr AND p.adjg_ref_nbr = a.adjg_ref_nbr) AS lines
  FROM a),
r AS (
  SELECT x.branch_id, x.adjg_bat_nbr, x.adjg_ref_nbr, x.bat_nbr, x.adjd_bat_nbr, x.adjd_ref_nbr, sum(p.amt) AS amt,
         min(p.crtd_datetime) AS listed, CASE WHEN bool_or(p.batch_status = 'C') THEN max(x.paid_on) END AS confirmed
  FROM x JOIN p USING (branch_id, bat_nbr, adjd_bat_nbr, adjd_ref_nbr, adjg_bat_nbr, adjg_ref_nbr) WHERE p.counts GROUP BY 1, 2, 3, 4, 5, 6
  UNION ALL
  SELECT branch_id, adjg_bat_nbr, adjg_ref_nbr, bat_nbr, adjd_bat_nbr, adjd_ref_nbr, header_amt, created, paid_on FROM x WHERE lines = 0)
SELECT branch_id, adjg_bat_nbr AS bat_nbr, adjg_ref_nbr AS ref_nbr, CAST(sum(amt) AS DECIMAL(18, 2)) AS applied,
       count(*) AS documents, min(CAST(listed AS DATE)) AS listed_date, max(confirmed) AS confirmed_date
FROM r GROUP BY 1, 2, 3
