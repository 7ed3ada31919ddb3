"""Declared schemas of the order-to-cash input tables.

Money is decimal(18,2), quantities and rates decimal(18,4), times are
local wall-clock timestamps without zone. Ids are strings. Header/line
documents are keyed by branch and number together.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
M = T.DecimalType(18, 2)
Q = T.DecimalType(18, 4)
TS = T.TimestampNTZType()
D = T.DateType()
B = T.BooleanType()
I = T.IntegerType()
F64 = T.DoubleType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(
        ("invt_id", S), ("descr", S), ("descr1", S), ("class_id", S), ("brand", S),
        ("stk_unit", S), ("lot_ser_track", B)),
    "customers": _schema(
        ("cust_id", S), ("valid_from", TS), ("valid_to", TS), ("branch_id", S),
        ("cust_name", S), ("channel", S), ("shop_type", S), ("state", S),
        ("district", S), ("ward", S), ("addr1", S), ("phone", S), ("tax_code", S),
        ("terms", S), ("payments_form", S), ("status", S)),
    "requests": _schema(
        ("branch_id", S), ("order_nbr", S), ("cust_id", S), ("slsper_id", S),
        ("order_type", S), ("status", S), ("order_date", TS), ("orig_order_nbr", S),
        ("sales_route_id", S), ("insert_from", S), ("line_amt", M), ("remark", S),
        ("crtd_user", S), ("crtd_datetime", TS), ("approve_datetime", TS),
        ("lupd_datetime", TS)),
    "request_lines": _schema(
        ("branch_id", S), ("order_nbr", S), ("line_ref", S), ("invt_id", S),
        ("line_qty", Q), ("sls_price", M), ("free_item", B), ("before_vat_amount", M),
        ("after_vat_amount", M), ("tax_id", S), ("unit_mult_div", S), ("unit_rate", Q)),
    "invoices": _schema(
        ("branch_id", S), ("order_nbr", S), ("orig_order_nbr", S), ("cust_id", S),
        ("invoice_cust_id", S), ("order_type", S), ("sales_order_type", S),
        ("status", S), ("order_date", TS), ("invc_nbr", S), ("invc_note", S),
        ("ar_bat_nbr", S), ("ar_ref_nbr", S), ("payments_form", S), ("terms", S),
        ("contract_id", S), ("reason_code", S), ("crtd_datetime", TS)),
    "invoice_lines": _schema(
        ("branch_id", S), ("order_nbr", S), ("line_ref", S), ("orig_order_nbr", S),
        ("original_line_ref", S), ("invt_id", S), ("site_id", S), ("slsper_id", S),
        ("sup_id", S), ("asm", S), ("rsm", S), ("line_qty", Q), ("free_item", B),
        ("sls_price", M), ("before_vat_price", M), ("before_vat_amount", M),
        ("after_vat_amount", M), ("vat_amount", M), ("disc_amt", M), ("disc_pct", Q),
        ("group_disc_amt1", M), ("group_disc_pct1", Q), ("doc_disc_amt", M),
        ("tax_rate", Q)),
    "lots": _schema(
        ("branch_id", S), ("order_nbr", S), ("om_line_ref", S), ("lot_ser_nbr", S),
        ("qty", Q), ("exp_date", D)),
    "ar_documents": _schema(
        ("branch_id", S), ("bat_nbr", S), ("ref_nbr", S), ("cust_id", S),
        ("slsper_id", S), ("doc_type", S), ("doc_date", D), ("due_date", D),
        ("ord_nbr", S), ("invc_nbr", S), ("invc_note", S), ("orig_doc_amt", M),
        ("doc_bal", M), ("terms", S), ("rlsed", B), ("crtd_datetime", TS)),
    "adjustments": _schema(
        ("branch_id", S), ("bat_nbr", S), ("adjd_bat_nbr", S), ("adjd_ref_nbr", S),
        ("adjg_bat_nbr", S), ("adjg_ref_nbr", S), ("adj_amt", M), ("adjg_doc_date", D),
        ("reversal", S), ("crtd_datetime", TS)),
    "books": _schema(
        ("branch_id", S), ("bat_nbr", S), ("slsper_id", S), ("delivery_unit", S),
        ("truck_id", S), ("status", S), ("issue_date", TS), ("approve_date", TS),
        ("crtd_datetime", TS), ("lupd_datetime", TS)),
    "deliveries": _schema(
        ("branch_id", S), ("bat_nbr", S), ("order_nbr", S), ("sequence", I),
        ("slsper_id", S), ("status", S), ("crtd_datetime", TS), ("lupd_datetime", TS)),
    "checkins": _schema(
        ("branch_id", S), ("slsper_id", S), ("cust_id", S), ("visit_id", S),
        ("check_type", S), ("update_time", TS), ("sync_time", TS), ("lat", F64),
        ("lng", F64), ("note", S)),
    "invoice_discounts": _schema(
        ("branch_id", S), ("order_nbr", S), ("disc_ref", S), ("programme_id", S), ("family", S),
        ("disc_level", S), ("line_refs", T.ArrayType(S)), ("free_item_id", S), ("disc_pct", Q), ("disc_amt", M)),
    "loyalty_ledger": _schema(
        ("programme_id", S), ("branch_id", S), ("cust_id", S), ("entry_type", S), ("line_ref", S), ("redeem_ref", S),
        ("entry_date", D), ("status", S), ("level_id", S), ("level_descr", S), ("level_type", S), ("bonus", Q),
        ("from_date", D), ("to_date", D), ("amt", M), ("reward", M), ("reward_back", M), ("order_nbr", S)),
    "order_log": _schema(
        ("branch_id", S), ("order_nbr", S), ("log_type", S), ("crtd_datetime", TS), ("slsper_id", S), ("note", S),
        ("distance_m", I), ("ar_bat_nbr", S), ("ar_ref_nbr", S), ("receive_amt", M), ("reason_code", S)),
    "payment_details": _schema(
        ("branch_id", S), ("bat_nbr", S), ("adjd_bat_nbr", S), ("adjd_ref_nbr", S), ("adjg_bat_nbr", S),
        ("adjg_ref_nbr", S), ("line_ref", S), ("batch_status", S), ("account_id", S), ("amt", M), ("crtd_datetime", TS)),
}

# Natural keys of each table: rows sharing a key describe the same record.
KEYS: dict[str, tuple[str, ...]] = {
    "products": ("invt_id",),
    "customers": ("cust_id", "valid_from"),
    "requests": ("branch_id", "order_nbr"),
    "request_lines": ("branch_id", "order_nbr", "line_ref"),
    "invoices": ("branch_id", "order_nbr"),
    "invoice_lines": ("branch_id", "order_nbr", "line_ref"),
    "lots": ("branch_id", "order_nbr", "om_line_ref", "lot_ser_nbr"),
    "ar_documents": ("branch_id", "bat_nbr", "ref_nbr"),
    "books": ("branch_id", "bat_nbr"),
    "deliveries": ("branch_id", "bat_nbr", "order_nbr", "sequence"),
}
