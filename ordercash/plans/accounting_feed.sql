-- Released sale issues (same-day cancellations removed) as sold and gift lines at the net price,
-- and reward rows: each invoice's document discount by tax rate, negative.
WITH inv AS (SELECT * FROM invoices WHERE status = 'C'),
same_day AS (
  SELECT s.branch_id, s.order_nbr FROM inv s JOIN inv c
    ON s.branch_id = c.branch_id AND s.invc_nbr = c.invc_nbr AND s.invc_note = c.invc_note
  WHERE s.order_type IN ('IN', 'IO', 'EP', 'NP') AND c.order_type IN ('CO', 'HK')
    AND CAST(s.order_date AS DATE) = CAST(c.order_date AS DATE)),
cur AS (
  SELECT cust_id, branch_id AS home_branch FROM customers WHERE valid_to IS NULL
  QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY valid_from DESC) = 1),
h AS (
  SELECT i.branch_id, i.order_nbr, CAST(i.order_date AS DATE) AS doc_date, i.order_type, i.invc_nbr, i.invc_note,
         upper(trim(i.cust_id)) AS cust_id, i.order_type IN ('EP', 'NP') AS non_sale,
         coalesce(c.home_branch <> i.branch_id, false) AS inter_branch
  FROM inv i LEFT JOIN cur c ON c.cust_id = upper(trim(i.cust_id))
  WHERE i.order_type IN ('IN', 'IO', 'EP', 'NP')
    AND NOT EXISTS (SELECT 1 FROM same_day d WHERE d.branch_id = i.branch_id AND d.order_nbr = i.order_nbr)),
l AS (SELECT l.* FROM invoice_lines l JOIN h USING (branch_id, order_nbr)),
goods AS (
  SELECT branch_id, order_nbr, CASE WHEN free_item THEN 'gift' ELSE 'sold' END AS row_kind, line_ref, invt_id, site_id,
         CAST(line_qty AS DECIMAL(18, 4)) AS qty, CAST(coalesce(tax_rate, 0) AS DECIMAL(9, 4)) AS tax_rate,
         CAST(CASE WHEN free_item THEN 0 ELSE line_qty * before_vat_price END AS DECIMAL(18, 2)) AS amount
  FROM l),
p AS (
  SELECT branch_id, order_nbr, coalesce(tax_rate, 0) AS tax_rate,
         sum(CAST(line_qty * sls_price AS DECIMAL(18, 2))) AS value, sum(coalesce(doc_disc_amt, 0)) AS r
  FROM l GROUP BY 1, 2, 3),
q AS (
  SELECT *, sum(r) OVER w AS reward, sum(value) OVER w AS total,
         row_number() OVER (PARTITION BY branch_id, order_nbr ORDER BY tax_rate) AS rn
  FROM p WINDOW w AS (PARTITION BY branch_id, order_nbr)),
s AS (SELECT *, CASE WHEN total = 0 THEN 0 ELSE round(reward * value / total, 0) END AS part FROM q),
u AS (SELECT *, reward - sum(part) OVER (PARTITION BY branch_id, order_nbr) AS rest FROM s),
rewards AS (
  SELECT branch_id, order_nbr, 'reward' AS row_kind, NULL AS line_ref, NULL AS invt_id, NULL AS site_id,
         CAST(NULL AS DECIMAL(18, 4)) AS qty, CAST(tax_rate AS DECIMAL(9, 4)) AS tax_rate,
         CAST(-(CASE WHEN rn = 1 THEN part + rest ELSE part END) AS DECIMAL(18, 2)) AS amount
  FROM u WHERE reward <> 0),
src AS (
  SELECT i.branch_id, i.order_nbr, s.order_nbr AS source_order_nbr, s.invc_nbr AS source_invc_nbr
  FROM inv i LEFT JOIN requests r ON r.branch_id = i.branch_id AND r.order_nbr = i.orig_order_nbr
  JOIN inv s ON s.branch_id = i.branch_id AND s.order_type IN ('IN', 'IO', 'EP', 'NP')
    AND ((i.sales_order_type = 'RP' AND s.order_nbr = i.orig_order_nbr) OR s.orig_order_nbr = r.orig_order_nbr)
  QUALIFY row_number() OVER (
    PARTITION BY i.branch_id, i.order_nbr
    ORDER BY i.sales_order_type = 'RP' AND s.order_nbr = i.orig_order_nbr DESC, s.order_nbr, s.invc_nbr NULLS FIRST) = 1)
SELECT h.branch_id, h.order_nbr, h.doc_date, h.order_type, h.invc_nbr, h.invc_note, h.cust_id, x.row_kind,
       x.line_ref, x.invt_id, x.site_id, x.qty, x.tax_rate, x.amount, h.non_sale, h.inter_branch,
       src.source_order_nbr, src.source_invc_nbr
FROM (SELECT * FROM goods UNION ALL SELECT * FROM rewards) x JOIN h USING (branch_id, order_nbr)
LEFT JOIN src USING (branch_id, order_nbr)
