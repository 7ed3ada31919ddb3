-- Net and tax of each request line; net rounded half away from zero in exact integer cents.
WITH x AS (
  SELECT branch_id, order_nbr, line_ref,
         coalesce(TRY_CAST(nullif(regexp_extract(tax_id, '([0-9]+)', 1), '') AS INTEGER), 0) AS rate,
         CAST(after_vat_amount AS DECIMAL(18, 2)) AS gross
  FROM request_lines)
SELECT branch_id, order_nbr, line_ref, rate, gross,
       CAST(sign(gross) * ((abs(CAST(gross * 100 AS HUGEINT)) * 2 + (100 + rate)) // (2 * (100 + rate)))
            AS DECIMAL(18, 2)) AS net,
       CAST(gross - sign(gross) * ((abs(CAST(gross * 100 AS HUGEINT)) * 2 + (100 + rate)) // (2 * (100 + rate)))
            AS DECIMAL(18, 2)) AS tax
FROM x
