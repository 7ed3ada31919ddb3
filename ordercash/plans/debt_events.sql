-- Seven dated debt events per issued sale invoice; sales before the first day of the second month of
-- sales open the ledger. Later sales do so when dispatched in
-- their first book. Cancelled sales get no delivered, collected, listed or confirmed events; a return of some
-- goods takes its own credit off and leaves the rest.
WITH inv AS (SELECT * FROM invoices WHERE status = 'C'),
same_day AS (
  SELECT s.branch_id, s.order_nbr FROM inv s JOIN inv c
    ON s.branch_id = c.branch_id AND s.invc_nbr = c.invc_nbr AND s.invc_note = c.invc_note
  WHERE s.order_type IN ('IN', 'IO', 'EP', 'NP') AND c.order_type IN ('CO', 'HK')
    AND CAST(s.order_date AS DATE) = CAST(c.order_date AS DATE)),
spine AS (
  SELECT i.branch_id, i.order_nbr AS invoice_nbr, i.orig_order_nbr AS request_nbr, upper(trim(i.cust_id)) AS cust_id,
         d.bat_nbr, d.ref_nbr, CAST(i.order_date AS DATE) AS sale_date, i.payments_form,
         i.crtd_datetime AS invoice_created, d.slsper_id AS rep, d.doc_date,
         CASE WHEN upper(trim(d.terms)) = 'O1' THEN CAST(d.doc_date + INTERVAL 30 DAY AS DATE) ELSE d.due_date END AS due_date,
         d.orig_doc_amt AS amount, upper(trim(d.terms)) AS terms
  FROM inv i JOIN ar_documents d ON d.branch_id = i.branch_id AND d.bat_nbr = i.ar_bat_nbr AND d.ref_nbr = i.ar_ref_nbr
  WHERE i.order_type IN ('IN', 'IO', 'EP', 'NP')
    AND NOT EXISTS (SELECT 1 FROM same_day x WHERE x.branch_id = i.branch_id AND x.order_nbr = i.order_nbr)),
returned AS (
  SELECT branch_id, invoice_nbr, min(return_date) AS return_date FROM (
    SELECT s.branch_id, s.order_nbr AS invoice_nbr, CAST(c.order_date AS DATE) AS return_date
    FROM inv s JOIN inv c ON s.branch_id = c.branch_id AND s.invc_nbr = c.invc_nbr AND s.invc_note = c.invc_note
    WHERE s.order_type IN ('IN', 'IO', 'EP', 'NP') AND c.order_type IN ('CO', 'HK')
      AND CAST(s.order_date AS DATE) <> CAST(c.order_date AS DATE)) GROUP BY 1, 2),
credits AS (
  SELECT i.branch_id, i.orig_order_nbr AS invoice_nbr, CAST(i.order_date AS DATE) AS credited_on, d.orig_doc_amt AS credit
  FROM inv i JOIN ar_documents d ON d.branch_id = i.branch_id AND d.bat_nbr = i.ar_bat_nbr AND d.ref_nbr = i.ar_ref_nbr
  WHERE i.order_type = 'IR'),
bk AS (
  SELECT d.branch_id, d.order_nbr AS request_nbr, b.slsper_id AS driver, b.delivery_unit,
         CAST(b.issue_date AS DATE) AS issued, min(d.lupd_datetime) FILTER (WHERE d.status = 'C') AS delivered_at
  FROM deliveries d JOIN books b ON b.branch_id = d.branch_id AND b.bat_nbr = d.bat_nbr AND b.status = 'C'
  GROUP BY d.branch_id, d.bat_nbr, d.order_nbr, b.slsper_id, b.delivery_unit, b.issue_date),
app AS (
  SELECT branch_id, bat_nbr, adjd_bat_nbr, adjd_ref_nbr, adjg_bat_nbr, adjg_ref_nbr, sum(adj_amt) AS adj_amt,
         min(crtd_datetime) AS crtd_datetime, max(adjg_doc_date) AS paid_on
  FROM (SELECT DISTINCT * FROM adjustments WHERE coalesce(trim(reversal), '') <> 'R') GROUP BY ALL),
det AS (
  SELECT branch_id, bat_nbr, adjd_bat_nbr, adjd_ref_nbr, adjg_bat_nbr, adjg_ref_nbr, true AS has_lines,
         sum(amt) FILTER (WHERE batch_status <> 'V' AND account_id IS DISTINCT FROM '711') AS amt,
         min(crtd_datetime) FILTER (WHERE batch_status <> 'V' AND account_id IS DISTINCT FROM '711') AS listed,
         bool_or(batch_status = 'C' AND account_id IS DISTINCT FROM '711') AS is_confirmed
  FROM payment_details GROUP BY ALL),
adj AS (
  SELECT a.branch_id, a.adjd_bat_nbr AS bat_nbr, a.adjd_ref_nbr AS ref_nbr, coalesce(d.amt, a.adj_amt) AS applied,
         CAST(coalesce(d.listed, a.crtd_datetime) AS DATE) AS listed_on, a.paid_on, CAST(p.crtd_datetime AS DATE) AS reported_on,
         coalesce(d.is_confirmed, true) AS is_confirmed
  FROM app a LEFT JOIN det d USING (branch_id, bat_nbr, adjd_bat_nbr, adjd_ref_nbr, adjg_bat_nbr, adjg_ref_nbr)
  LEFT JOIN ar_documents p ON p.branch_id = a.branch_id AND p.bat_nbr = a.adjg_bat_nbr AND p.ref_nbr = a.adjg_ref_nbr
  WHERE (d.has_lines IS NULL OR d.listed IS NOT NULL) AND coalesce(p.doc_type, 'PP') <> 'CM'),
cut AS (SELECT CAST(date_trunc('month', min(order_date)) + INTERVAL 1 MONTH AS DATE) AS c FROM invoices),
sp AS (
  SELECT s.*, r.return_date FROM spine s LEFT JOIN returned r USING (branch_id, invoice_nbr)
  WHERE s.sale_date < (SELECT c FROM cut)
     OR EXISTS (SELECT 1 FROM bk WHERE bk.branch_id = s.branch_id AND bk.request_nbr = s.request_nbr)),
ev AS (
  SELECT sp.*, rep AS collector, CAST(NULL AS VARCHAR) AS delivery_unit, 'opening' AS event, doc_date AS event_date,
         amount AS amt FROM sp WHERE sale_date < (SELECT c FROM cut)
  UNION ALL
  SELECT sp.*, bk.driver, bk.delivery_unit, 'dispatched', greatest(bk.issued, sp.sale_date), sp.amount
  FROM sp JOIN (SELECT * FROM bk QUALIFY row_number() OVER (
                  PARTITION BY branch_id, request_nbr
                  ORDER BY issued, driver, delivery_unit NULLS FIRST) = 1) bk USING (branch_id, request_nbr)
  WHERE sp.sale_date >= (SELECT c FROM cut)
  UNION ALL
  SELECT sp.*, bk.driver, bk.delivery_unit, 'delivered', CAST(bk.delivered_at AS DATE), sp.amount
  FROM sp JOIN bk USING (branch_id, request_nbr) WHERE sp.return_date IS NULL AND bk.delivered_at IS NOT NULL
  UNION ALL
  SELECT sp.*, sp.rep, NULL, 'returned', sp.return_date, sp.amount FROM sp WHERE sp.return_date IS NOT NULL
  UNION ALL
  SELECT sp.*, sp.rep, NULL, 'returned', credits.credited_on, credits.credit
  FROM sp JOIN credits USING (branch_id, invoice_nbr) WHERE sp.return_date IS NULL
  UNION ALL
  SELECT sp.*, sp.rep, NULL, 'collected', adj.reported_on, adj.applied
  FROM sp JOIN adj USING (branch_id, bat_nbr, ref_nbr) WHERE sp.return_date IS NULL AND adj.reported_on IS NOT NULL
  UNION ALL
  SELECT sp.*, sp.rep, NULL, 'listed', adj.listed_on, adj.applied
  FROM sp JOIN adj USING (branch_id, bat_nbr, ref_nbr) WHERE sp.return_date IS NULL
  UNION ALL
  SELECT sp.*, sp.rep, NULL, 'confirmed', adj.paid_on, adj.applied
  FROM sp JOIN adj USING (branch_id, bat_nbr, ref_nbr) WHERE sp.return_date IS NULL AND adj.is_confirmed)
SELECT branch_id, request_nbr, invoice_nbr, bat_nbr, ref_nbr, cust_id, rep, collector, delivery_unit, event,
       event_date, CAST(amt AS DECIMAL(18, 2)) AS amount, due_date, terms, payments_form, invoice_created
FROM ev
