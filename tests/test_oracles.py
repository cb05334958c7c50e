"""Every job with a reference SQL statement gives the same rows as DuckDB running it."""

import os

import pytest

import oracle


def test_batch_late_windows_match_reference_sql(spark, data_root):
    from eventide.plans import sensors
    base = os.path.join(data_root, "odd")
    problem = oracle.diff(sensors.late_window_with_side_output(spark, base), sensors.LATE_WINDOW_WITH_SIDE_OUTPUT_SQL,
                          base)
    assert problem is None, problem


def test_batch_reconciliation_matches_reference_sql(spark, data_root):
    from eventide.plans import orders
    base = os.path.join(data_root, "odd")
    problem = oracle.diff(orders.payment_reconciliation(spark, base), orders.PAYMENT_RECONCILIATION_SQL, base)
    assert problem is None, problem
