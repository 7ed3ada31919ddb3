-- Requests, approvals, net sales, returns and visits per rep and month.
WITH parts AS (
  SELECT slsper_id, CAST(date_trunc('month', crtd_datetime) AS DATE) AS month, 1 AS requests,
         CASE WHEN status IN ('C', 'E') THEN 1 ELSE 0 END AS approved, 0 AS sales, 0 AS returns, 0 AS visits
  FROM requests
  UNION ALL
  SELECT l.slsper_id, CAST(date_trunc('month', h.order_date) AS DATE), 0, 0,
         CASE WHEN h.order_type IN ('IN', 'IO', 'EP', 'NP') AND NOT l.free_item THEN l.before_vat_amount ELSE 0 END,
         CASE WHEN h.order_type IN ('CO', 'HK', 'IR') AND NOT l.free_item THEN l.before_vat_amount ELSE 0 END, 0
  FROM invoice_lines l JOIN invoices h ON h.branch_id = l.branch_id AND h.order_nbr = l.order_nbr
  WHERE h.status = 'C' AND h.order_type IN ('IN', 'IO', 'EP', 'NP', 'CO', 'HK', 'IR')
  UNION ALL
  SELECT slsper_id, month, 0, 0, 0, 0, count(DISTINCT visit_id)
  FROM (SELECT slsper_id, CAST(date_trunc('month', update_time) AS DATE) AS month, visit_id FROM checkins
        WHERE check_type = 'IO') GROUP BY 1, 2)
SELECT slsper_id, month, sum(requests) AS requests, sum(approved) AS approved,
       CAST(sum(sales) AS DECIMAL(18, 2)) AS sales, CAST(sum(returns) AS DECIMAL(18, 2)) AS returns,
       sum(visits) AS visits
FROM parts GROUP BY 1, 2
HAVING sum(requests) <> 0 OR sum(approved) <> 0 OR sum(sales) <> 0 OR sum(returns) <> 0 OR sum(visits) <> 0
