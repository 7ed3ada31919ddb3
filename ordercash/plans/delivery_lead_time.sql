-- Minute boundaries from request creation to each completed attempt's last update.
SELECT d.branch_id, d.order_nbr, d.bat_nbr, d.sequence, b.slsper_id AS driver, b.delivery_unit,
       date_diff('minute', r.crtd_datetime, d.lupd_datetime) AS minutes
FROM deliveries d
JOIN requests r ON r.branch_id = d.branch_id AND r.order_nbr = d.order_nbr
LEFT JOIN books b ON b.branch_id = d.branch_id AND b.bat_nbr = d.bat_nbr
WHERE d.status = 'C'
