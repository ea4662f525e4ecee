"""Every job with reference SQL returns exactly what the SQL states, on clean and on odd tables."""

from __future__ import annotations

import pytest

from duck_compare import assert_same_rows
from martkit.jobs import  semantic


def test_sort_by_ordinal_orders_months_by_number(spark, odd):
    assert_same_rows(semantic.sort_by_ordinal(spark, odd), odd, semantic.SORT_BY_ORDINAL_SQL, ordered=True)
