-- Each rep's supervisor and managers from the latest invoice line.
WITH x AS (
  SELECT l.slsper_id, l.sup_id, l.asm, l.rsm, i.crtd_datetime, l.order_nbr, l.line_ref
  FROM invoice_lines l LEFT JOIN invoices i ON i.branch_id = l.branch_id AND i.order_nbr = l.order_nbr),
last AS (
  SELECT * FROM x QUALIFY row_number() OVER (
    PARTITION BY slsper_id ORDER BY crtd_datetime DESC NULLS LAST, order_nbr DESC, line_ref DESC) = 1),
agg AS (SELECT slsper_id, count(*) AS lines, count(DISTINCT sup_id) AS supervisors FROM x GROUP BY 1)
SELECT a.slsper_id, l.sup_id, l.asm, l.rsm, a.lines, a.supervisors
FROM agg a JOIN last l ON l.slsper_id IS NOT DISTINCT FROM a.slsper_id
