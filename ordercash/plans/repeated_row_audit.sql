-- Distinct rows occurring more than once in the adjustment and check-in feeds.
SELECT 'adjustments' AS source, concat_ws('|', bat_nbr, adjd_bat_nbr, adjd_ref_nbr) AS row_key, count(*) AS copies
FROM adjustments
GROUP BY branch_id, bat_nbr, adjd_bat_nbr, adjd_ref_nbr, adjg_bat_nbr, adjg_ref_nbr, adj_amt, adjg_doc_date,
         reversal, crtd_datetime
HAVING count(*) > 1
UNION ALL
SELECT 'checkins', concat_ws('|', visit_id, check_type, strftime(update_time, '%Y-%m-%d %H:%M:%S.%f')), count(*)
FROM checkins GROUP BY branch_id, slsper_id, cust_id, visit_id, check_type, update_time, sync_time, lat, lng, note
HAVING count(*) > 1
