-- Customer version valid at invoice creation; blank name or channel from the current version.
WITH c AS (SELECT *, upper(trim(cust_id)) AS ck FROM customers),
cur AS (SELECT * FROM c WHERE valid_to IS NULL
        QUALIFY row_number() OVER (PARTITION BY ck ORDER BY valid_from DESC) = 1),
v AS (
  SELECT i.branch_id, i.order_nbr, i.cust_id, c.valid_from, c.cust_name, c.channel
  FROM invoices i
  LEFT JOIN c ON c.ck = upper(trim(i.cust_id)) AND c.valid_from <= i.crtd_datetime
             AND (c.valid_to IS NULL OR i.crtd_datetime <= c.valid_to)
  QUALIFY row_number() OVER (PARTITION BY i.branch_id, i.order_nbr ORDER BY c.valid_from DESC NULLS LAST) = 1)
SELECT v.branch_id, v.order_nbr, v.cust_id, v.valid_from AS version_from,
       CASE WHEN nullif(trim(v.cust_name), '') IS NULL THEN cur.cust_name ELSE v.cust_name END AS cust_name,
       upper(trim(CASE WHEN nullif(trim(v.channel), '') IS NULL THEN cur.channel ELSE v.channel END)) AS channel
FROM v LEFT JOIN cur ON cur.ck = upper(trim(v.cust_id))
