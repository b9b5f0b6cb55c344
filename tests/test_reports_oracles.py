"""Quality, payment, returns, stock and customer jobs agree with their SQL statements at sf0.01."""

import pytest

from chandlery.plans import customers, payments, quality, stock
from tests.oracle import assert_same_rows, plan_sql

QUERIES = [
    (quality, "orders_profile"), (quality, "null_audit"), (quality, "table_volumes"),
    (quality, "exact_duplicate_rows"), (quality, "orphan_references"), (quality, "typed_table_constraints"),
    (quality, "categorical_value_audit"), (quality, "duplicate_product_names"),
    (quality, "order_value_statistics"), (quality, "order_total_outliers"),
    (payments, "payment_reconciliation"), (payments, "unpaid_orders"), (payments, "payment_method_mix"),
    (payments, "payment_retry_outcomes"), (payments, "returns_rate_by_category"),
    (payments, "net_revenue_by_month"), (payments, "refunds_by_reason"),
    (stock, "stock_on_hand"), (stock, "stock_running_balance"), (stock, "negative_stock_events"),
    (stock, "stock_sales_reconciliation"), (stock, "stock_cover_days"),
    (customers, "customer_history"),
]


@pytest.mark.parametrize("module,name", QUERIES, ids=[n for _, n in QUERIES])
def test_matches_sql(spark, sf001, module, name):
    df = getattr(module, name)(spark, sf001)
    assert assert_same_rows(df, sf001, plan_sql(name)) > 0
