"""Property checks: the merge operators agree with a plain Python model on random small tables."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=5))
values = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
rows = st.lists(st.tuples(keys, values), max_size=8)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, data):
    return spark.createDataFrame(data, "k int, v string")


def _bag(df):
    return Counter((r.k, r.v) for r in df.collect())


edit_times = st.sampled_from(["2024-01-01 00:00:00", "2024-01-02 00:00:00"])
line_rows = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 2), st.sampled_from([1, 2, None]),
                               st.sampled_from([1.5, 2.5, float("nan")]), st.sampled_from(["x", "y", None]),
                               edit_times, st.sampled_from(["f1", "f2"])), max_size=10)


def _plain(values):
    return tuple("NaN" if isinstance(v, float) and v != v else v for v in values)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=line_rows)
def test_pruned_current_rows_agree_with_the_full_rule(spark, data):
    from martkit.operators.current import current_rows
    df = spark.createDataFrame(data, "id int, a int, b int, c double, note string, LastEditedWhen string, "
                                     "SourceFile string")
    rank = ("a", "b", "c", "note")
    full = {r.id: r for r in current_rows(df, "id", rank=rank).collect()}
    for needed in (("b",), ("a", "c")):
        pruned = current_rows(df, "id", rank=rank, needed=needed).collect()
        assert {r.id: _plain(r[c] for c in needed) for r in pruned} == \
            {k: _plain(v[c] for c in needed) for k, v in full.items()}
