"""The REST source against an in-memory transport (no server, no network)."""

from __future__ import annotations

import datetime as dt
import json
import sys
import uuid

import pytest
from pyspark import cloudpickle

from ledgerstar.sources import extract, rest_api
from ledgerstar.sources.detail_fetches import detail_fetch_status
from ledgerstar.sources.tables import read_extract

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeApi:
    """Made-up API responses for the test: 3 pages of customers, an optional
    page that always fails, and detail documents with one 404 and one 429."""

    def __init__(self, failing_page=None):
        self.failing_page = failing_page
        self.calls = 0

    def request(self, method, path, params):
        self.calls += 1
        if path == rest_api.DETAIL_ENDPOINT:
            i = int(params["id"])
            if i == 404:
                return 404, None
            if i == 429:
                return 429, None
            return 200, json.dumps({"id": i, "number": f"S-{i}"})
        page = int(params["sp.page"])
        if page == self.failing_page:
            return 500, None
        if "filter.transDate.op" in params:
            if page > 1:
                return 200, '{"d":[]}'
            return 200, json.dumps({"d": [{"from": params["filter.transDate.val[0]"]}]})
        if page > 3:
            return 200, '{"d":[]}'
        return 200, json.dumps({"s": True, "d": [{"id": page * 10 + k} for k in range(2)]})


def ok_api():
    return FakeApi()


def failing_api():
    return FakeApi(failing_page=2)


@pytest.mark.parametrize("partitions", [1, 2, 5])
def test_pages_split_over_partitions(spark, partitions):
    df = rest_api.read_list_pages(spark, ok_api, "customer", partitions=partitions,
                                  requests_per_second=0)
    assert sorted(r.page for r in df.collect()) == [1, 2, 3]


def test_windowed_listing_uses_disjoint_slices(spark):
    df = rest_api.read_list_pages(spark, ok_api, "salesInvoice", requests_per_second=0,
                                  start=dt.date(2026, 12, 1), end=dt.date(2026, 12, 31),
                                  slice_days=7)
    starts = sorted(json.loads(r.body)["d"][0]["from"] for r in df.collect())
    assert starts == ["01/12/2026", "08/12/2026", "15/12/2026", "22/12/2026", "29/12/2026"]
    assert rest_api.date_slices(dt.date(2026, 12, 1), dt.date(2026, 12, 31), 7)[-1] == \
        (dt.date(2026, 12, 29), dt.date(2026, 12, 31))


def test_failing_page_fails_the_read(spark):
    df = rest_api.read_list_pages(spark, failing_api, "customer", requests_per_second=0)
    with pytest.raises(Exception):
        df.collect()


def test_detail_fetch_logs_every_attempt(spark):
    ids = spark.createDataFrame([(7,), (404,), (429,)], "invoice_id bigint")
    rows = rest_api.fetch_details(ids, ok_api, partitions=2, requests_per_second=0,
                                  retries=2).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.invoice_id, []).append(r.http_status)
    assert by_id == {7: [200], 404: [404], 429: [429, 429, 429]}
    assert all((r.body is None) == (r.http_status != 200) for r in rows)


class WrappedApi(FakeApi):
    """Made-up answers: one page for each list, details wrapped in "d", one of them failing."""

    def request(self, method, path, params):
        if path == rest_api.DETAIL_ENDPOINT:
            i = int(params["id"])
            return (rest_api.NO_ANSWER, None) if i == 11 else (200, json.dumps({"d": {"id": i}}))
        first = int(params["sp.page"]) == 1 and \
            params.get("filter.transDate.val[0]", "01/12/2026") == "01/12/2026"
        return 200, json.dumps({"d": [{"id": 10}, {"id": 11}] if first else []})


def test_extract_lands_both_tables(spark, tmp_path):
    extract.land_extract(spark, WrappedApi, str(tmp_path), dt.date(2026, 12, 1),
                         dt.date(2026, 12, 31), requests_per_second=0, details_per_second=0,
                         detail_root="d")
    pages = read_extract(spark, str(tmp_path), "api_list_pages").collect()
    assert sorted(p.entity for p in pages) == sorted(rest_api.ENDPOINTS)
    status = {r.invoice_id: (r.attempts, r.last_status, r.usable) for r in detail_fetch_status(
        read_extract(spark, str(tmp_path), "invoice_doc_fetches")).collect()}
    assert status == {10: (1, 200, True), 11: (3, rest_api.NO_ANSWER, False)}


def test_parameters_travel_in_the_url(monkeypatch):
    asked = []

    def answer(request, timeout):
        asked.append(request)
        raise OSError("no network in this test")

    monkeypatch.setattr(rest_api.urllib.request, "urlopen", answer)
    api = rest_api.HttpTransport("https://api.example/v1/", {"Authorization": "Bearer made-up"})
    assert api.request("POST", "item/list.do", {"sp.page": 2, "filter.transDate.val[0]": "01/12/2026"}) \
        == (rest_api.NO_ANSWER, None)
    assert asked[0].full_url == ("https://api.example/v1/item/list.do?sp.page=2"
                                 "&filter.transDate.val%5B0%5D=01%2F12%2F2026")
    assert (asked[0].method, asked[0].data) == ("POST", b"")
    assert asked[0].headers["Content-type"] == "application/json"


class DeafApi:
    """A made-up API that answers every request with the same page."""

    def request(self, method, path, params):
        return 200, '{"d":[{"id":1}]}'


def test_repeated_page_ends_the_read(spark):
    with pytest.raises(Exception, match="repeats the page before"):
        rest_api.read_list_pages(spark, DeafApi, "customer", requests_per_second=0).collect()


class LoggingApi:
    """A made-up API with one customer and one invoice a day; it writes down each request
    and breaks the connection for good at the one named ``broken``."""

    def __init__(self, log, broken=None):
        self.log, self.broken = log, broken

    def request(self, method, path, params):
        start = params.get("filter.transDate.val[0]", "")
        what = f"{path} {params.get('id', '')}{start} {params.get('sp.page', '')}"
        if what == self.broken:
            raise ConnectionError(what)
        (self.log / uuid.uuid4().hex).write_text(what)
        if path == rest_api.DETAIL_ENDPOINT:
            return 200, json.dumps({"id": params["id"]})
        if params["sp.page"] > 1 or path not in (rest_api.ENDPOINTS["salesInvoice"],
                                                 rest_api.ENDPOINTS["customer"]):
            return 200, '{"d":[]}'
        if not start:
            return 200, '{"d":[{"id":1,"transDate":null}]}'
        first, last = (dt.datetime.strptime(params[f"filter.transDate.val[{k}]"], "%d/%m/%Y")
                       for k in (0, 1))
        days = [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]
        return 200, json.dumps({"d": [{"id": int(f"{d:%m%d}"), "number": f"S-{d:%d}",
                                       "transDate": f"{d:%d/%m/%Y}"} for d in days]})

    def asked(self):
        return sorted(f.read_text() for f in self.log.iterdir())


def test_stopped_extract_goes_on(spark, tmp_path):
    log, folder = tmp_path / "log", str(tmp_path / "extract")
    log.mkdir()
    window = dt.date(2026, 12, 1), dt.date(2026, 12, 20)

    def land(broken=None):
        extract.land_extract(spark, lambda: LoggingApi(log, broken), folder, *window,
                             requests_per_second=0, details_per_second=0, details_per_file=4)

    listing = rest_api.ENDPOINTS["salesInvoice"]
    for broken in (f"{listing} 08/12/2026 1", f"{rest_api.DETAIL_ENDPOINT} 1211 "):
        with pytest.raises(Exception, match="ConnectionError"):
            land(broken)
    land()
    asked = LoggingApi(log).asked()
    lists = [a for a in asked if not a.startswith(rest_api.DETAIL_ENDPOINT)]
    details = [a for a in asked if a.startswith(rest_api.DETAIL_ENDPOINT)]
    assert len(lists) == len(set(lists)) == 5 + 1 + 3 * 2  # the customers have a second, empty page
    assert len(set(details)) == 20 and len(details) < 20 + 4  # but for the file that was cut off
    land()
    assert LoggingApi(log).asked() == asked
    fetched = read_extract(spark, folder, "invoice_doc_fetches").collect()
    assert sorted(r.invoice_id for r in fetched) == list(range(1201, 1221))
    assert read_extract(spark, folder, "api_list_pages").count() == 1 + 3
    with pytest.raises(ValueError, match="2026-12-01 to 2026-12-20"):
        extract.land_extract(spark, DeafApi, folder, window[0], window[0])


@pytest.mark.parametrize("condition, days, starts", [
    ("trans_date between '2026-12-03' and '2026-12-12'", range(3, 13), ["03/12/2026", "10/12/2026"]),
    ("trans_date > '2026-12-03' and trans_date < '2026-12-06'", range(4, 6), ["04/12/2026"]),
    ("trans_date = '2026-12-03' and invoice_number = 'S-03'", [3], ["03/12/2026"]),
    ("trans_date > '2026-12-03' and trans_date < '2026-12-02'", [], []),
    ("trans_date > '2026-12-03'", [], [""])])
def test_dates_asked_for_reach_the_api(spark, tmp_path, condition, days, starts):
    found = rest_api.read_invoices(spark, lambda: LoggingApi(tmp_path), requests_per_second=0) \
        .where(condition).collect()
    assert sorted(r.trans_date.day for r in found) == list(days)
    assert sorted({a.split(" ")[1] for a in LoggingApi(tmp_path).asked()}) == starts
