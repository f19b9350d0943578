"""Feature drift against plain counts, and splits of whole cards."""

from collections import Counter

import numpy as np
import pytest

from riskframe.operators import drift as ops
from riskframe.plans import drift
from riskframe.plans.base import cleaned_set


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_drift_equals_plain_counts(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = cleaned_set(spark, path).select("batch_id", *ops.NUMERIC_FEATURES, *ops.CATEGORICAL_FEATURES).collect()
    batches = sorted({r.batch_id for r in rows})
    found = {(r.batch_id, r.feature): r for r in drift.feature_drift(spark, path).collect()}
    assert len(found) == 10 * (len(batches) - 1)

    def number(value):
        try:
            return float(value) if value is not None and np.isfinite(float(value)) else None
        except ValueError:
            return None

    for old, new in zip(batches, batches[1:]):
        for name in ops.NUMERIC_FEATURES + ops.CATEGORICAL_FEATURES:
            a, b = ([r[name] for r in rows if r.batch_id == batch] for batch in (old, new))
            if name in ops.NUMERIC_FEATURES:
                a, b = (np.sort([x for x in map(number, side) if x is not None]) for side in (a, b))
                at = np.concatenate([a, b])
                want = max(abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b))) \
                    if len(a) and len(b) else None
                slack = 0.01
            else:
                x, y = Counter(a), Counter(b)
                want, slack = sum(abs(x[v] / len(a) - y[v] / len(b)) for v in x | y) / 2, 1e-9
            got = found[new, name]
            assert (got.previous_count, got.value_count) == (len(a), len(b))
            assert got.distance == (want if want is None else pytest.approx(want, abs=slack)) and got.alert == (
                got.distance is not None and got.distance > 0.1)


def test_a_new_batch_needs_only_stored_summaries(spark, tmp_path):
    columns = ["batch_id", *ops.NUMERIC_FEATURES, *ops.CATEGORICAL_FEATURES]

    def upload(batch, amount):  # made up: only the amounts shift
        return spark.createDataFrame([(batch, float(i % 50 + amount), "7", None, "x", *"abcdef") for i in range(500)],
                                     ", ".join(f"{c} {'double' if c == 'txn_amount' else 'string'}" for c in columns))

    drift.store_summaries(upload("B1", 0), str(tmp_path))
    drift.store_summaries(upload("B2", 0), str(tmp_path))
    first = drift.stored_drift(spark, str(tmp_path))
    assert first.count() == 10 and first.where("alert").count() == 0
    drift.store_summaries(upload("B3", 20), str(tmp_path))
    alerts = drift.stored_drift(spark, str(tmp_path)).where("alert").collect()
    assert [(r.batch_id, r.feature) for r in alerts] == [("B3", "txn_amount")] and alerts[0].distance == pytest.approx(0.4, abs=0.01)
