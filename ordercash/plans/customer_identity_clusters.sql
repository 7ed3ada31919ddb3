-- Transitive closure of customers sharing a normalised phone or tax code.
WITH RECURSIVE cur AS (
  SELECT * FROM customers WHERE valid_to IS NULL
  QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY valid_from DESC) = 1),
links AS (
  SELECT cust_id, 'phone:' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS v FROM cur
  UNION SELECT cust_id, 'tax:' || nullif(trim(upper(tax_code)), '') FROM cur),
edges AS (SELECT DISTINCT a.cust_id AS a, b.cust_id AS b FROM links a JOIN links b ON a.v = b.v),
reach(a, b) AS (SELECT cust_id, cust_id FROM cur UNION SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b)
SELECT a AS cust_id, min(b) AS cluster_id, count(DISTINCT b) AS size FROM reach GROUP BY a
