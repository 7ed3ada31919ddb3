-- Current customer master with assembled address, payment class and request activity.
WITH cur AS (
  SELECT * FROM customers WHERE valid_to IS NULL
  QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY valid_from DESC) = 1),
v AS (SELECT cust_id, count(*) AS versions FROM customers GROUP BY 1),
a AS (SELECT upper(trim(cust_id)) AS cust_id, count(*) AS n, min(CAST(order_date AS DATE)) AS first_date
      FROM requests GROUP BY 1)
SELECT c.cust_id, c.branch_id, c.cust_name, upper(trim(c.channel)) AS channel,
       concat_ws(', ', nullif(trim(c.addr1), ''), nullif(trim(c.ward), ''), nullif(trim(c.district), ''),
                 nullif(trim(c.state), '')) AS address,
       CASE WHEN c.payments_form IN ('B', 'C') THEN 'cash' ELSE 'transfer' END AS payment_class,
       CASE WHEN trim(c.terms) = 'O1' THEN 30 ELSE TRY_CAST(trim(c.terms) AS INTEGER) END AS credit_days,
       v.versions, coalesce(a.n, 0) AS request_count, a.first_date AS first_request_date
FROM cur c JOIN v USING (cust_id) LEFT JOIN a USING (cust_id)
