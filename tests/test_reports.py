"""Worked cases of the marts and the cohort report.  All rows are made up for the test."""

from datetime import date, datetime
from decimal import Decimal

from tessera.model import TABLES
from tessera.operators.staging import ChangeInputs
from tessera.operators.vault import ComputedVault
from tessera.plans import cohort, marts
from tessera.sources.tables import conform

SNAP = "2024-02-01 00:00:00"


def _table(spark, name, ddl, rows):
    return conform(spark.createDataFrame(rows, ddl), TABLES[name])


def _vault(spark, snapshots):
    return ComputedVault(spark, ChangeInputs(snapshots, None, SNAP))


def test_purchase_mart(spark):
    orders = _table(spark, "orders", "order_id bigint, order_external_id string, order_date timestamp_ntz",
                    [(1, "o-1", datetime(2024, 1, 10, 9)), (2, "o-2", datetime(2024, 1, 10, 17))])
    products = _table(spark, "products", "product_id bigint, product_sku string, product_name string, "
                      "category string, brand string",
                      [(1, "SKU-1", "Widget", "Tools", "Acme")])
    items = _table(spark, "order_items", "order_item_id bigint, order_external_id string, product_sku string, "
                   "quantity int, unit_price decimal(15,2), total_price decimal(15,2), created_at timestamp_ntz",
                   [(1, "o-1", "SKU-1", 2, Decimal("10.00"), Decimal("20.00"), None),
                    (2, "o-2", "SKU-1", 1, Decimal("16.00"), Decimal("16.00"), None),
                    (3, "o-3", "SKU-2", None, None, None, datetime(2024, 1, 11, 8))])
    vault = _vault(spark, {"orders": orders, "products": products, "order_items": items})
    rows = sorted(tuple(r) for r in marts.purchase_analytics(vault).collect())
    assert rows == [
        (date(2024, 1, 10), "SKU-1", 831406485, "Widget", "Tools", 2044236882, "Acme", 3,
         Decimal("36.00"), Decimal("13.000000")),
        (date(2024, 1, 11), "SKU-2", 985870636, "SKU-2", "Unknown", 1768620816, "Unknown", 0,
         Decimal("0.00"), Decimal("0.000000")),
    ]


def test_warehouse_mart_weighted_and_unweighted(spark):
    day = datetime(2024, 1, 10, 8)
    ships = _table(spark, "shipments",
                   "shipment_id bigint, shipment_external_id string, order_external_id string, "
                   "origin_warehouse_code string, created_date timestamp_ntz, dispatched_date timestamp_ntz, "
                   "estimated_delivery_date timestamp_ntz, actual_delivery_date timestamp_ntz",
                   [(1, "s-1", "o-1", "WH-1", day, datetime(2024, 1, 10, 9), datetime(2024, 1, 12), datetime(2024, 1, 13)),
                    (2, "s-2", "o-2", "WH-1", day, datetime(2024, 1, 10, 10), datetime(2024, 1, 12), datetime(2024, 1, 11)),
                    (3, "s-3", None, None, day, None, None, None)])
    warehouses = _table(spark, "warehouses", "warehouse_id bigint, warehouse_code string, warehouse_name string",
                        [(1, "WH-1", "Main")])
    orders = _table(spark, "orders", "order_id bigint, order_external_id string, user_external_id string",
                    [(1, "o-1", "u-1"), (2, "o-2", "u-1")])
    items = _table(spark, "order_items", "order_item_id bigint, order_external_id string, product_sku string, quantity int",
                   [(1, "o-1", "A", 1), (2, "o-1", "B", 2), (3, "o-1", "C", 3), (4, "o-2", "A", 4)])
    vault = _vault(spark, {"shipments": ships, "warehouses": warehouses, "orders": orders,
                           "order_items": items})
    weighted = {r.warehouse_name: r for r in marts.warehouse_delivery(vault).collect()}
    main = weighted["Main"]
    assert (main.warehouse_id, main.order_count, main.total_shipment_qty,
            main.delayed_orders_count, main.unique_customers_count) == (1970556206, 2, 10, 1, 1)
    assert abs(main.avg_processing_time_min - 75.0) < 1e-9
    unknown = weighted["Unknown Warehouse"]
    assert (unknown.warehouse_code, unknown.warehouse_id, unknown.order_count,
            unknown.total_shipment_qty, unknown.avg_processing_time_min,
            unknown.delayed_orders_count, unknown.unique_customers_count) == (
        None, 1768620816, 0, 0, None, 0, 0)
    plain = {r.warehouse_name: r for r in marts.warehouse_delivery(vault, weighted=False).collect()}
    assert abs(plain["Main"].avg_processing_time_min - 90.0) < 1e-9
    assert sorted(map(str, marts.warehouse_delivery(vault, days=spark.sql("SELECT DATE'2024-01-10'")).collect())) == sorted(
        map(str, weighted.values()))
    assert marts.warehouse_delivery(vault, days=spark.sql("SELECT DATE'2024-01-11'")).count() == 0


COHORT_ORDERS = [
    ("u1", datetime(2024, 1, 10), "100"), ("u1", datetime(2024, 2, 5), "50"),
    ("u1", datetime(2024, 4, 1), "70"), ("u2", datetime(2024, 1, 20), "30"),
    ("u3", datetime(2024, 1, 25), "20"), ("u4", datetime(2024, 2, 11), "40"),
    ("u5", datetime(2023, 12, 31), "10"), ("u5", datetime(2024, 2, 15), "60"),
]


def _orders(spark):
    return spark.createDataFrame(
        [(u, d, Decimal(a)) for u, d, a in COHORT_ORDERS],
        "user_external_id string, order_date timestamp_ntz, total_amount decimal(15,2)")


def test_cohort_report(spark):
    rows = {r.cohort_month: r for r in
            cohort.cohort_retention_report(_orders(spark), "2024-01-01", "2025-01-01").collect()}
    jan, feb = rows[date(2024, 1, 1)], rows[date(2024, 2, 1)]
    assert set(rows) == {date(2024, 1, 1), date(2024, 2, 1)}
    assert (jan.cohort_size, jan.period_0_pct, jan.period_1_pct, jan.period_2_pct, jan.period_3_pct) == (
        3, Decimal("100.00"), Decimal("33.33"), None, Decimal("33.33"))
    assert (jan.total_cohort_revenue, jan.avg_revenue_per_customer) == (Decimal("150.00"), Decimal("50.00"))
    assert (feb.cohort_size, feb.period_0_pct, feb.period_1_pct) == (1, Decimal("100.00"), None)
    assert (feb.total_cohort_revenue, feb.avg_revenue_per_customer) == (Decimal("150.00"), Decimal("150.00"))
    assert all(getattr(jan, f"period_{k}_pct") is None for k in range(4, 12))


def test_cohort_own_revenue_and_activity(spark):
    own = {r.cohort_month: r.own_revenue for r in
           cohort.cohort_own_revenue(_orders(spark), "2024-01-01", "2025-01-01").collect()}
    assert own == {date(2024, 1, 1): Decimal("270.00"), date(2024, 2, 1): Decimal("40.00")}
    act = {(r.cohort_month, r.month_offset): r.active_users for r in
           cohort.cohort_activity(_orders(spark), "2024-01-01", "2025-01-01").collect()}
    assert act == {(date(2024, 1, 1), 0): 3, (date(2024, 1, 1), 1): 1, (date(2024, 1, 1), 3): 1,
                   (date(2024, 2, 1), 0): 1}


def test_user_month_spine(spark):
    rows = cohort.user_month_spine(_orders(spark), "2024-04-01").collect()
    u1 = sorted((r.month, r.month_offset, r.orders, r.amount) for r in rows if r.user_external_id == "u1")
    assert u1 == [(date(2024, 1, 1), 0, 1, Decimal("100.00")), (date(2024, 2, 1), 1, 1, Decimal("50.00")),
                  (date(2024, 3, 1), 2, 0, Decimal("0.00")), (date(2024, 4, 1), 3, 1, Decimal("70.00"))]
    u5 = [r for r in rows if r.user_external_id == "u5"]
    assert len(u5) == 5 and min(r.month for r in u5) == date(2023, 12, 1)
