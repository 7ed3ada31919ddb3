-- The request table after merging every daily batch: the latest row per key, customer id cleaned.
SELECT branch_id, order_nbr, upper(trim(cust_id)) AS cust_id, status, order_type, line_amt, crtd_datetime,
       lupd_datetime
FROM requests
QUALIFY row_number() OVER (PARTITION BY branch_id, order_nbr ORDER BY lupd_datetime DESC) = 1
