-- Rows read, written, rejected and removed as copies per ingested table, after id cleaning,
-- blank and sentinel-date nulling, de-duplication, key checks and parent checks.
WITH c_products AS (SELECT DISTINCT CASE WHEN trim(upper(trim(invt_id))) = '' THEN NULL ELSE upper(trim(invt_id)) END AS invt_id, CASE WHEN trim(descr) = '' THEN NULL ELSE descr END AS descr, CASE WHEN trim(descr1) = '' THEN NULL ELSE descr1 END AS descr1, CASE WHEN trim(class_id) = '' THEN NULL ELSE class_id END AS class_id, CASE WHEN trim(brand) = '' THEN NULL ELSE brand END AS brand, CASE WHEN trim(stk_unit) = '' THEN NULL ELSE stk_unit END AS stk_unit, lot_ser_track FROM products),
g_products AS (SELECT * FROM c_products WHERE invt_id IS NOT NULL),
c_customers AS (SELECT DISTINCT CASE WHEN trim(upper(trim(cust_id))) = '' THEN NULL ELSE upper(trim(cust_id)) END AS cust_id, CASE WHEN CAST(valid_from AS DATE) = DATE '1900-01-01' THEN NULL ELSE valid_from END AS valid_from, CASE WHEN CAST(valid_to AS DATE) = DATE '1900-01-01' THEN NULL ELSE valid_to END AS valid_to, CASE WHEN trim(upper(trim(branch_id))) = '' THEN NULL ELSE upper(trim(branch_id)) END AS branch_id, CASE WHEN trim(cust_name) = '' THEN NULL ELSE cust_name END AS cust_name, CASE WHEN trim(channel) = '' THEN NULL ELSE channel END AS channel, CASE WHEN trim(shop_type) = '' THEN NULL ELSE shop_type END AS shop_type, CASE WHEN trim(state) = '' THEN NULL ELSE state END AS state, CASE WHEN trim(district) = '' THEN NULL ELSE district END AS district, CASE WHEN trim(ward) = '' THEN NULL ELSE ward END AS ward, CASE WHEN trim(addr1) = '' THEN NULL ELSE addr1 END AS addr1, CASE WHEN trim(phone) = '' THEN NULL ELSE phone END AS phone, CASE WHEN trim(tax_code) = '' THEN NULL ELSE tax_code END AS tax_code, CASE WHEN trim(terms) = '' THEN NULL ELSE terms END AS terms, CASE WHEN trim(payments_form) = '' THEN NULL ELSE payments_form END AS payments_form, CASE WHEN trim(status) = '' THEN NULL ELSE status END AS status FROM customers),
g_customers AS (SELECT * FROM c_customers WHERE cust_id IS NOT NULL AND valid_from IS NOT NULL),
c_requests AS (SELECT DISTINCT CASE WHEN trim(upper(trim(branch_id))) = '' THEN NULL ELSE upper(trim(branch_id)) END AS branch_id, CASE WHEN trim(upper(trim(order_nbr))) = '' THEN NULL ELSE upper(trim(order_nbr)) END AS order_nbr, CASE WHEN trim(upper(trim(cust_id))) = '' THEN NULL ELSE upper(trim(cust_id)) END AS cust_id, CASE WHEN trim(slsper_id) = '' THEN NULL ELSE slsper_id END AS slsper_id, CASE WHEN trim(order_type) = '' THEN NULL ELSE order_type END AS order_type, CASE WHEN trim(status) = '' THEN NULL ELSE status END AS status, CASE WHEN CAST(order_date AS DATE) = DATE '1900-01-01' THEN NULL ELSE order_date END AS order_date, CASE WHEN trim(orig_order_nbr) = '' THEN NULL ELSE orig_order_nbr END AS orig_order_nbr, CASE WHEN trim(sales_route_id) = '' THEN NULL ELSE sales_route_id END AS sales_route_id, CASE WHEN trim(insert_from) = '' THEN NULL ELSE insert_from END AS insert_from, line_amt, CASE WHEN trim(remark) = '' THEN NULL ELSE remark END AS remark, CASE WHEN trim(crtd_user) = '' THEN NULL ELSE crtd_user END AS crtd_user, CASE WHEN CAST(crtd_datetime AS DATE) = DATE '1900-01-01' THEN NULL ELSE crtd_datetime END AS crtd_datetime, CASE WHEN CAST(approve_datetime AS DATE) = DATE '1900-01-01' THEN NULL ELSE approve_datetime END AS approve_datetime, CASE WHEN CAST(lupd_datetime AS DATE) = DATE '1900-01-01' THEN NULL ELSE lupd_datetime END AS lupd_datetime FROM requests),
g_requests AS (SELECT * FROM c_requests WHERE branch_id IS NOT NULL AND order_nbr IS NOT NULL),
c_invoices AS (SELECT DISTINCT CASE WHEN trim(upper(trim(branch_id))) = '' THEN NULL ELSE upper(trim(branch_id)) END AS branch_id, CASE WHEN trim(upper(trim(order_nbr))) = '' THEN NULL ELSE upper(trim(order_nbr)) END AS order_nbr, CASE WHEN trim(orig_order_nbr) = '' THEN NULL ELSE orig_order_nbr END AS orig_order_nbr, CASE WHEN trim(upper(trim(cust_id))) = '' THEN NULL ELSE upper(trim(cust_id)) END AS cust_id, CASE WHEN trim(invoice_cust_id) = '' THEN NULL ELSE invoice_cust_id END AS invoice_cust_id, CASE WHEN trim(order_type) = '' THEN NULL ELSE order_type END AS order_type, CASE WHEN trim(sales_order_type) = '' THEN NULL ELSE sales_order_type END AS sales_order_type, CASE WHEN trim(status) = '' THEN NULL ELSE status END AS status, CASE WHEN CAST(order_date AS DATE) = DATE '1900-01-01' THEN NULL ELSE order_date END AS order_date, CASE WHEN trim(invc_nbr) = '' THEN NULL ELSE invc_nbr END AS invc_nbr, CASE WHEN trim(invc_note) = '' THEN NULL ELSE invc_note END AS invc_note, CASE WHEN trim(ar_bat_nbr) = '' THEN NULL ELSE ar_bat_nbr END AS ar_bat_nbr, CASE WHEN trim(ar_ref_nbr) = '' THEN NULL ELSE ar_ref_nbr END AS ar_ref_nbr, CASE WHEN trim(payments_form) = '' THEN NULL ELSE payments_form END AS payments_form, CASE WHEN trim(terms) = '' THEN NULL ELSE terms END AS terms, CASE WHEN trim(contract_id) = '' THEN NULL ELSE contract_id END AS contract_id, CASE WHEN trim(reason_code) = '' THEN NULL ELSE reason_code END AS reason_code, CASE WHEN CAST(crtd_datetime AS DATE) = DATE '1900-01-01' THEN NULL ELSE crtd_datetime END AS crtd_datetime FROM invoices),
g_invoices AS (SELECT * FROM c_invoices WHERE branch_id IS NOT NULL AND order_nbr IS NOT NULL),
c_request_lines AS (SELECT DISTINCT CASE WHEN trim(upper(trim(branch_id))) = '' THEN NULL ELSE upper(trim(branch_id)) END AS branch_id, CASE WHEN trim(upper(trim(order_nbr))) = '' THEN NULL ELSE upper(trim(order_nbr)) END AS order_nbr, CASE WHEN trim(upper(trim(line_ref))) = '' THEN NULL ELSE upper(trim(line_ref)) END AS line_ref, CASE WHEN trim(upper(trim(invt_id))) = '' THEN NULL ELSE upper(trim(invt_id)) END AS invt_id, line_qty, sls_price, free_item, before_vat_amount, after_vat_amount, CASE WHEN trim(tax_id) = '' THEN NULL ELSE tax_id END AS tax_id, CASE WHEN trim(unit_mult_div) = '' THEN NULL ELSE unit_mult_div END AS unit_mult_div, unit_rate FROM request_lines),
g_request_lines AS (SELECT * FROM c_request_lines x WHERE branch_id IS NOT NULL AND order_nbr IS NOT NULL AND line_ref IS NOT NULL AND EXISTS (SELECT 1 FROM g_requests y WHERE x.branch_id = y.branch_id AND x.order_nbr = y.order_nbr)),
c_invoice_lines AS (SELECT DISTINCT CASE WHEN trim(upper(trim(branch_id))) = '' THEN NULL ELSE upper(trim(branch_id)) END AS branch_id, CASE WHEN trim(upper(trim(order_nbr))) = '' THEN NULL ELSE upper(trim(order_nbr)) END AS order_nbr, CASE WHEN trim(upper(trim(line_ref))) = '' THEN NULL ELSE upper(trim(line_ref)) END AS line_ref, CASE WHEN trim(orig_order_nbr) = '' THEN NULL ELSE orig_order_nbr END AS orig_order_nbr, CASE WHEN trim(original_line_ref) = '' THEN NULL ELSE original_line_ref END AS original_line_ref, CASE WHEN trim(upper(trim(invt_id))) = '' THEN NULL ELSE upper(trim(invt_id)) END AS invt_id, CASE WHEN trim(site_id) = '' THEN NULL ELSE site_id END AS site_id, CASE WHEN trim(slsper_id) = '' THEN NULL ELSE slsper_id END AS slsper_id, CASE WHEN trim(sup_id) = '' THEN NULL ELSE sup_id END AS sup_id, CASE WHEN trim(asm) = '' THEN NULL ELSE asm END AS asm, CASE WHEN trim(rsm) = '' THEN NULL ELSE rsm END AS rsm, line_qty, free_item, sls_price, before_vat_price, before_vat_amount, after_vat_amount, vat_amount, disc_amt, disc_pct, group_disc_amt1, group_disc_pct1, doc_disc_amt, tax_rate FROM invoice_lines),
g_invoice_lines AS (SELECT * FROM c_invoice_lines x WHERE branch_id IS NOT NULL AND order_nbr IS NOT NULL AND line_ref IS NOT NULL AND EXISTS (SELECT 1 FROM g_invoices y WHERE x.branch_id = y.branch_id AND x.order_nbr = y.order_nbr)),
c_lots AS (SELECT DISTINCT CASE WHEN trim(upper(trim(branch_id))) = '' THEN NULL ELSE upper(trim(branch_id)) END AS branch_id, CASE WHEN trim(upper(trim(order_nbr))) = '' THEN NULL ELSE upper(trim(order_nbr)) END AS order_nbr, CASE WHEN trim(upper(trim(om_line_ref))) = '' THEN NULL ELSE upper(trim(om_line_ref)) END AS om_line_ref, CASE WHEN trim(upper(trim(lot_ser_nbr))) = '' THEN NULL ELSE upper(trim(lot_ser_nbr)) END AS lot_ser_nbr, qty, CASE WHEN CAST(exp_date AS DATE) = DATE '1900-01-01' THEN NULL ELSE exp_date END AS exp_date FROM lots),
g_lots AS (SELECT * FROM c_lots x WHERE branch_id IS NOT NULL AND order_nbr IS NOT NULL AND om_line_ref IS NOT NULL AND lot_ser_nbr IS NOT NULL AND EXISTS (SELECT 1 FROM g_invoice_lines y WHERE x.branch_id = y.branch_id AND x.order_nbr = y.order_nbr AND x.om_line_ref = y.line_ref))
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows_read, (SELECT count(*) FROM g_products) AS rows_written, (SELECT count(*) FROM c_products) - (SELECT count(*) FROM g_products) AS rows_rejected, (SELECT count(*) FROM products) - (SELECT count(*) FROM c_products) AS rows_deduplicated
UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_read, (SELECT count(*) FROM g_customers) AS rows_written, (SELECT count(*) FROM c_customers) - (SELECT count(*) FROM g_customers) AS rows_rejected, (SELECT count(*) FROM customers) - (SELECT count(*) FROM c_customers) AS rows_deduplicated
UNION ALL
SELECT 'requests' AS table_name, (SELECT count(*) FROM requests) AS rows_read, (SELECT count(*) FROM g_requests) AS rows_written, (SELECT count(*) FROM c_requests) - (SELECT count(*) FROM g_requests) AS rows_rejected, (SELECT count(*) FROM requests) - (SELECT count(*) FROM c_requests) AS rows_deduplicated
UNION ALL
SELECT 'invoices' AS table_name, (SELECT count(*) FROM invoices) AS rows_read, (SELECT count(*) FROM g_invoices) AS rows_written, (SELECT count(*) FROM c_invoices) - (SELECT count(*) FROM g_invoices) AS rows_rejected, (SELECT count(*) FROM invoices) - (SELECT count(*) FROM c_invoices) AS rows_deduplicated
UNION ALL
SELECT 'request_lines' AS table_name, (SELECT count(*) FROM request_lines) AS rows_read, (SELECT count(*) FROM g_request_lines) AS rows_written, (SELECT count(*) FROM c_request_lines) - (SELECT count(*) FROM g_request_lines) AS rows_rejected, (SELECT count(*) FROM request_lines) - (SELECT count(*) FROM c_request_lines) AS rows_deduplicated
UNION ALL
SELECT 'invoice_lines' AS table_name, (SELECT count(*) FROM invoice_lines) AS rows_read, (SELECT count(*) FROM g_invoice_lines) AS rows_written, (SELECT count(*) FROM c_invoice_lines) - (SELECT count(*) FROM g_invoice_lines) AS rows_rejected, (SELECT count(*) FROM invoice_lines) - (SELECT count(*) FROM c_invoice_lines) AS rows_deduplicated
UNION ALL
SELECT 'lots' AS table_name, (SELECT count(*) FROM lots) AS rows_read, (SELECT count(*) FROM g_lots) AS rows_written, (SELECT count(*) FROM c_lots) - (SELECT count(*) FROM g_lots) AS rows_rejected, (SELECT count(*) FROM lots) - (SELECT count(*) FROM c_lots) AS rows_deduplicated
