"""Values at the edges of what reports and batch rules promise."""

from decimal import Decimal

from basketry.functions.columns import cents_from_double
from basketry.operators import baskets, sketches, summaries
from basketry.plans import jobs


def test_money_is_rounded_once(spark):
    raw = spark.createDataFrame([(0.00499999999999999,), (1.005,), (-1.005,)], "x double")
    found = [r[0] for r in raw.select(cents_from_double("x")).collect()]
    assert found == [Decimal("0.00"), Decimal("1.01"), Decimal("-1.01")]


def test_quantiles_without_lines_are_three_nulls(spark):
    items = spark.createDataFrame([], "order_id bigint, total_price decimal(10,2)")
    rows = sketches.approx_order_total_quantiles(items).collect()
    assert [(r["quantile"], r["order_total"]) for r in rows] == [(0.5, None), (0.9, None), (0.99, None)]


def test_emails_differing_in_a_final_sigma_collide(spark):
    customers = spark.createDataFrame([(1, "ΑΣ@x"), (2, "ασ@x"), (3, "b@x")], "id bigint, email string")
    assert [r["ids"] for r in summaries.email_case_collisions(customers).collect()] == [[1, 2]]


def test_components_join_a_long_chain(spark):
    items = spark.createDataFrame([(o, p) for o in range(300) for p in (o, o + 1)], "order_id bigint, product_id bigint")
    assert {r["component"] for r in baskets.copurchase_components(items).collect()} == {0}


def test_sql_reports_leave_the_sessions_views_alone(spark, sf001):
    spark.range(1).createOrReplaceTempView("orders")
    jobs.run_packaged_report(spark, sf001, "order_totals").count()
    assert spark.table("orders").columns == ["id"]
    assert "products" not in {t.name for t in spark.catalog.listTables() if t.isTemporary}
    spark.catalog.dropTempView("orders")
