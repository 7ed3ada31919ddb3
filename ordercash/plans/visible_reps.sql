-- The reps each user may see: oneself and everyone below, following each person's latest superior upwards.
WITH RECURSIVE l AS (
  SELECT l.*, i.crtd_datetime FROM invoice_lines l JOIN invoices i USING (branch_id, order_nbr)),
named AS (
  SELECT slsper_id AS m, sup_id AS s, crtd_datetime, order_nbr, branch_id, line_ref FROM l
  UNION ALL SELECT sup_id, asm, crtd_datetime, order_nbr, branch_id, line_ref FROM l
  UNION ALL SELECT asm, rsm, crtd_datetime, order_nbr, branch_id, line_ref FROM l),
up AS (
  SELECT m, s FROM named WHERE trim(m) <> '' AND trim(s) <> '' AND m <> s
  QUALIFY row_number() OVER (PARTITION BY m ORDER BY crtd_datetime DESC, order_nbr DESC, branch_id DESC, line_ref DESC, s DESC) = 1),
seen AS (
  SELECT DISTINCT slsper_id, slsper_id AS user_id, 0 AS levels, [slsper_id] AS path FROM l WHERE trim(slsper_id) <> ''
  UNION ALL
  SELECT seen.slsper_id, up.s, levels + 1, list_append(path, up.s) FROM seen JOIN up ON up.m = seen.user_id
  WHERE NOT list_contains(path, up.s))
SELECT user_id, slsper_id, levels FROM seen
