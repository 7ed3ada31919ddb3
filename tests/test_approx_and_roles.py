"""Approximate distinct buyers against exact counts; the first-match staff role rule."""

from pyspark.sql import functions as F

from ordercash.plans import reporting, sales


def test_approx_distinct_buyers_close_to_exact(spark, sf001, duck001):
    got = {(r.invt_id, r.month): r.buyers for r in sales.approx_distinct_buyers(spark, sf001).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck001.sql("""
        SELECT l.invt_id, CAST(date_trunc('month', h.order_date) AS DATE), count(DISTINCT upper(trim(h.cust_id)))
        FROM invoice_lines l JOIN invoices h ON h.branch_id = l.branch_id AND h.order_nbr = l.order_nbr
        WHERE h.status = 'C' AND h.order_type IN ('IN', 'IO', 'EP', 'NP') GROUP BY 1, 2""").fetchall()}
    assert got.keys() == exact.keys() and exact
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_staff_role_first_match(spark):
    users = spark.createDataFrame(
        [("U1", "SALES,LOG", "S"), ("U2", "MDS", "D"), ("U3", "CS", "D"), ("U4", "CS,SALES", "S"),
         ("U5", "SALES", "RM"), ("U6", None, "X"), ("U7", "", None)],
        "user_id string, user_types string, position string")
    got = {r.user_id: r.role for r in users.select("user_id",
                                                   reporting.staff_role(F.col("user_types"), F.col("position")).alias("role")).collect()}
    # LOG beats everything; a delivery position beats CS; CS beats a sales position; otherwise the position.
    assert got == {"U1": "logistics", "U2": "delivery_team", "U3": "delivery_team", "U4": "customer_service",
                   "U5": "sales", "U6": "X", "U7": None}
