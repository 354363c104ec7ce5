"""Clearing out replaced table states."""

from __future__ import annotations

import datetime as dt
import json

from ledgerstar.plans import jobs
from ledgerstar.sources.cleanup import clean_up
from ledgerstar.sources.store import Journal, TableStore
from tests.compare import duck


def test_kept_states_of_the_customer_master(spark, sf_small):
    rows = duck(sf_small).execute("""
        SELECT refreshed_at, count(*) FROM (SELECT DISTINCT * FROM customer_refreshes)
        GROUP BY 1 ORDER BY 1""").fetchall()
    until = [r[0] for r in rows[1:]] + [dt.datetime.max]
    staged_from = max((r[0] for r in rows if r[0] <= dt.datetime(2024, 6, 30)), default=None)
    want = [(at, n, end > dt.datetime(2026, 1, 4, 3) or at == staged_from)
            for (at, n), end in zip(rows, until)]
    got = sorted(map(tuple, jobs.warehouse_cleanup(spark, sf_small).collect()))
    assert got == want and {k for *_, k in got} == {True, False}


def test_only_unneeded_folders_go(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    day = dt.datetime(2026, 1, 1)

    def publish(number, months):
        df = spark.createDataFrame([(number, m) for m in months], "v int, load_month string")
        path = store.stage("t", df, f"run-{number}", partitioned=True)
        with store.transaction(f"run-{number}", day + dt.timedelta(days=number)):
            store.publish_parts("t", path, set(months), f"run-{number}")

    schema = spark.createDataFrame([], "v int").schema
    for number, months in enumerate((["2025-01", "2025-02"], ["2025-01"], ["2025-01", None], ["2025-01"])):
        publish(number, months)
    states = {n: sorted(r.v for r in store.at(n).read("t", schema).collect()) for n in range(1, 5)}
    Journal(store).mark("stopped", "staged", json.dumps({"begun": 2}))

    since = day + dt.timedelta(days=2)  # when the third commit replaced the second
    found = clean_up(store, since)
    assert [p.rsplit("/", 1)[1] for p in found] == ["load_month=2025-01"]
    assert store.at(1).read("t", schema).count() == 2  # a list deletes nothing
    other = TableStore(spark, store.root)
    assert clean_up(other, since, delete=True) == found == clean_up(store, since)  # not its own
    assert clean_up(store, since, delete=True) == found
    assert clean_up(store, since, delete=True) == []
    for n in (2, 3, 4):
        assert sorted(r.v for r in store.at(n).read("t", schema).collect()) == states[n]
    assert store.at(1).read("t", schema).count() == 1  # its other month is still in use
