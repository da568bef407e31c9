"""Reports published from stored gold tables equal those built from the feeds."""

from __future__ import annotations

import pytest

from tarmac.plans import reports
from tarmac.plans.publish import report_pack
from tarmac.plans.storage import TableStore

from .helpers import assert_same_rows


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_report_pack(spark, request, scratch_dir, tables):
    source = request.getfixturevalue(tables)
    totals = report_pack(spark, source, root=scratch_dir).collect()
    assert len(totals) == 9
    store = TableStore(spark, scratch_dir)
    for t in totals:
        expected = getattr(reports, t.report)(spark, source).collect()
        assert_same_rows(store.read(f"report_{t.report}").collect(), expected)
        assert t.row_count == len(expected)
        if t.report == "revenue_currency_rollup":
            expected = expected[:-1]
        for column in ("nb_bookings", "revenue_eur"):
            values = [r[column] for r in expected if column in r and r[column] is not None]
            assert t[column] == (pytest.approx(sum(values), abs=0.005) if values else None)
