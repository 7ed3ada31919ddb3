-- Delivered requests per branch and book month, and how many succeeded at the first attempt.
WITH per AS (
  SELECT branch_id, bat_nbr, order_nbr, bool_or(status = 'C') AS delivered,
         bool_or(sequence = 1 AND status = 'C') AS first_ok
  FROM deliveries GROUP BY 1, 2, 3)
SELECT p.branch_id, CAST(date_trunc('month', b.issue_date) AS DATE) AS month,
       count(*) FILTER (WHERE p.delivered) AS delivered, count(*) FILTER (WHERE p.first_ok) AS first_ok,
       CAST(count(*) FILTER (WHERE p.first_ok) AS DOUBLE) / count(*) FILTER (WHERE p.delivered) AS rate
FROM per p JOIN books b ON b.branch_id = p.branch_id AND b.bat_nbr = p.bat_nbr
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE p.delivered) > 0
