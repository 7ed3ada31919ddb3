-- Current customers whose id or name contains 'nha thuoc', ignoring case and accents.
WITH cur AS (
  SELECT * FROM customers WHERE valid_to IS NULL
  QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY valid_from DESC) = 1)
SELECT cust_id, cust_name, branch_id FROM cur
WHERE contains(replace(strip_accents(lower(cust_id)), 'đ', 'd'), 'nha thuoc')
   OR coalesce(contains(replace(strip_accents(lower(cust_name)), 'đ', 'd'), 'nha thuoc'), false)
