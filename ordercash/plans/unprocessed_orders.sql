-- Request lines of requests neither approved nor closed, VAT backed out at the tax code's rate.
WITH x AS (
  SELECT l.branch_id, l.order_nbr, l.line_ref, upper(trim(r.cust_id)) AS cust_id, r.status, l.invt_id,
         CAST(l.line_qty AS DECIMAL(18, 4)) AS qty,
         CAST(CASE WHEN l.free_item THEN 0 ELSE l.line_qty * l.sls_price END AS DECIMAL(18, 2)) AS amount_after_vat,
         coalesce(TRY_CAST(nullif(regexp_extract(l.tax_id, '([0-9]+)', 1), '') AS INTEGER), 0) AS rate
  FROM request_lines l JOIN requests r ON r.branch_id = l.branch_id AND r.order_nbr = l.order_nbr
  WHERE r.status NOT IN ('C', 'E', 'X'))
SELECT branch_id, order_nbr, line_ref, cust_id, status, invt_id, qty, amount_after_vat,
       CAST(round(amount_after_vat * 100 / (100 + rate), 0) AS DECIMAL(18, 2)) AS amount_before_vat
FROM x
