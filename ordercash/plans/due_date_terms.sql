-- Due date, credit days and pay-now flag from each invoice's terms.
WITH x AS (
  SELECT branch_id, order_nbr, upper(trim(terms)) AS terms, payments_form, CAST(order_date AS DATE) AS d,
         CASE WHEN upper(trim(terms)) = 'O1' THEN 30 ELSE TRY_CAST(upper(trim(terms)) AS INTEGER) END AS n
  FROM invoices)
SELECT branch_id, order_nbr, terms, CAST(coalesce(n, 0) AS INTEGER) AS credit_days,
       CAST(d + n * INTERVAL 1 DAY AS DATE) AS due_date,
       terms IN ('01', '03') AND payments_form IN ('B', 'C') AS pay_now
FROM x
