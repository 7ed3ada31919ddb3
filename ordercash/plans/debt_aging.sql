-- Part-paid invoice receivables classed by overdue days in bands of 30 days and in multiples of their term;
-- the business date is the latest document date.
WITH d AS (
  SELECT branch_id, bat_nbr, ref_nbr, cust_id, doc_date,
         CASE WHEN upper(trim(terms)) = 'O1' THEN CAST(doc_date + INTERVAL 30 DAY AS DATE)
              ELSE coalesce(due_date, doc_date) END AS due_date,
         CASE WHEN trim(terms) = 'O1' THEN 30 ELSE TRY_CAST(trim(terms) AS INTEGER) END AS term_days,
         orig_doc_amt, orig_doc_amt - doc_bal AS paid, doc_bal AS balance
  FROM ar_documents WHERE doc_type IN ('IN', 'CS') AND doc_bal <> orig_doc_amt AND doc_bal <> 0),
o AS (
  SELECT *, greatest(date_diff('day', due_date, (SELECT max(doc_date) FROM ar_documents)), 0) AS overdue_days,
         greatest(coalesce(term_days, 0), 1) AS term FROM d)
SELECT branch_id, bat_nbr, ref_nbr, cust_id, doc_date, due_date, term_days, orig_doc_amt, paid, balance, overdue_days,
       CASE WHEN overdue_days = 0 THEN 'not_due' WHEN overdue_days <= 30 THEN '1-30' WHEN overdue_days <= 60 THEN '31-60'
            WHEN overdue_days <= 90 THEN '61-90' ELSE 'over_90' END AS overdue_band,
       CASE WHEN overdue_days = 0 THEN 'not_due' WHEN overdue_days <= term THEN 'within_term'
            WHEN overdue_days <= 2 * term THEN 'over_term' ELSE 'long_overdue' END AS aging_class
FROM o
