"""The accounting REST API as a Spark source.

List endpoints are read with a Python Data Source: partition k of n requests
pages k+1, k+1+n, ... until it meets an empty page, or, for a date-windowed
listing, each partition pages through one disjoint date slice.  Detail
documents are fetched by ``fetch_details``, a ``mapInArrow`` over a DataFrame
of ids.  Both emit exactly the landed extract tables (``api_list_pages`` and
``invoice_doc_fetches``), and both spread one request budget over their
partitions, since more partitions do not raise the API's limit.

The HTTP client is a transport object built on the executors by a factory, so
tests can inject a transport that replays recorded responses.  The source is
lazy: land its output once (write it as a table), or every action fetches
again.  A list page that keeps failing, or repeats the one before, fails the read,
so nothing is landed.

This module imports only the standard library and PySpark, so it is shipped to
Python workers by value and needs no installation there.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, GreaterThan,
                                    GreaterThanOrEqual, InputPartition, LessThan, LessThanOrEqual)

LIST_SCHEMA = "entity string, page int, fetched_at timestamp_ntz, body string"
INVOICE_SCHEMA = "invoice_id bigint, invoice_number string, trans_date date"
FETCH_SCHEMA = "invoice_id bigint, fetched_at timestamp_ntz, http_status int, body string"

# The list and detail endpoints per entity, below the vendor's API prefix.
ENDPOINTS = {
    "customerCategory": "customer-category/list.do",
    "customer": "customer/list.do",
    "warehouse": "warehouse/list.do",
    "itemCategory": "item-category/list.do",
    "item": "item/list.do",
    "salesInvoice": "sales-invoice/list.do",
}
DETAIL_ENDPOINT = "sales-invoice/detail.do"
NO_ANSWER = 599  # the status recorded when no complete answer arrived


class HttpTransport:
    """Plain HTTP with bearer-token and session headers supplied by the caller.

    Parameters travel in the URL, whatever the method.
    """

    def __init__(self, base_url: str, headers: dict | None = None, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.headers = {"Content-Type": "application/json", **(headers or {})}
        self.timeout = timeout

    def request(self, method: str, path: str, params: dict) -> tuple[int, str | None]:
        url = f"{self.base_url}/{path}?{urllib.parse.urlencode(params)}"
        data = None if method == "GET" else b""
        req = urllib.request.Request(url, data=data, method=method, headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, None
        except (OSError, http.client.HTTPException, UnicodeDecodeError):
            return NO_ANSWER, None  # no connection, a timeout or a broken answer


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _readable_page(body: str | None) -> bool:
    """Whether a body is a JSON object, as every list page is."""
    try:
        return isinstance(json.loads(body), dict)
    except (TypeError, ValueError):
        return False


def _document(body: str | None, root: str) -> str | None:
    """The member ``root`` of an answer; the answer as it came if it has none."""
    if root and _readable_page(body):
        answer = json.loads(body)
        if root in answer:
            return json.dumps(answer[root], ensure_ascii=False)
    return body


def date_slices(start: dt.date, end: dt.date, days: int) -> list[tuple[dt.date, dt.date]]:
    """Disjoint inclusive slices of ``days`` days covering [start, end]."""
    out = []
    cur = start
    while cur <= end:
        last = min(end, cur + dt.timedelta(days=days - 1))
        out.append((cur, last))
        cur = last + dt.timedelta(days=1)
    return out


class _Slice(InputPartition):
    """Pages index+1, index+1+stride, ... of one date slice (or of everything);
    ``count`` is the number of slices read in parallel."""

    def __init__(self, index: int, stride: int, start: str | None, end: str | None, count: int):
        self.index, self.stride, self.start, self.end = index, stride, start, end
        self.count = count


class _ListReader(DataSourceReader):
    def __init__(self, options: dict, transport_factory: Callable):
        self.entity = options["entity"]
        self.endpoint = options.get("endpoint", ENDPOINTS.get(self.entity, ""))
        self.page_size = int(options.get("pageSize", 100))
        self.parallelism = int(options.get("partitions", 1))
        self.requests_per_second = float(options.get("requestsPerSecond", 1.0))
        self.retries = int(options.get("retries", 3))
        self.start = options.get("start")
        self.end = options.get("end")
        self.slice_days = int(options.get("sliceDays", 7))
        self.factory = transport_factory

    def _slices(self) -> list[_Slice]:
        if self.start and self.end:
            s = dt.date.fromisoformat(self.start)
            e = dt.date.fromisoformat(self.end)
            slices = date_slices(s, e, self.slice_days)
            return [_Slice(0, 1, a.isoformat(), b.isoformat(), len(slices)) for a, b in slices]
        return [_Slice(k, self.parallelism, None, None, self.parallelism)
                for k in range(self.parallelism)]

    def read(self, partition: _Slice) -> Iterator[tuple]:
        transport = self.factory()
        rps = self.requests_per_second
        pause = partition.count / rps if rps > 0 else 0
        page, records = partition.index + 1, None
        while True:
            params = {"sp.page": page, "sp.pageSize": self.page_size}
            if partition.start:
                a = dt.date.fromisoformat(partition.start)
                b = dt.date.fromisoformat(partition.end)
                params.update({"filter.transDate.op": "BETWEEN",
                               "filter.transDate.val[0]": f"{a:%d/%m/%Y}",
                               "filter.transDate.val[1]": f"{b:%d/%m/%Y}"})
            body = None
            for attempt in range(self.retries + 1):
                status, body = transport.request("POST", self.endpoint, params)
                if status == 200 and _readable_page(body):
                    break
                time.sleep(min(pause * (2 ** attempt), 60.0))
            else:
                raise RuntimeError(f"{self.entity} page {page} failed after "
                                   f"{self.retries + 1} attempts (status {status})")
            records, last = json.loads(body).get("d"), records
            if not records:
                return  # past the last page
            if records == last:
                raise RuntimeError(f"{self.entity} page {page} repeats the page before")
            yield (self.entity, page, _now(), body)
            page += partition.stride
            if pause:
                time.sleep(pause)


class _SlicedReader(_ListReader):
    def partitions(self):
        return self._slices()


def list_source(transport_factory: Callable) -> type:
    """A Data Source class for list endpoints whose executors build their
    transport with ``transport_factory`` (a picklable callable)."""

    class AccountingListSource(DataSource):
        @classmethod
        def name(cls):
            return "accounting_list"

        def schema(self):
            return LIST_SCHEMA

        def reader(self, schema):
            return _SlicedReader(self.options, transport_factory)

    return AccountingListSource


def read_list_pages(spark: SparkSession, transport_factory: Callable, entity: str,
                    partitions: int = 1, requests_per_second: float = 1.0,
                    start: dt.date | None = None, end: dt.date | None = None,
                    slice_days: int = 7) -> DataFrame:
    """The pages of one list endpoint as ``api_list_pages`` rows (lazy)."""
    cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
    spark.dataSource.register(list_source(transport_factory))
    reader = spark.read.format("accounting_list").option("entity", entity) \
        .option("partitions", partitions).option("requestsPerSecond", requests_per_second)
    if start is not None and end is not None:
        reader = reader.option("start", start.isoformat()).option("end", end.isoformat()) \
            .option("sliceDays", slice_days)
    return reader.load()


def fetch_lists(asked: DataFrame, transport_factory: Callable, partitions: int = 1,
                requests_per_second: float = 1.0) -> DataFrame:
    """``api_list_pages`` rows for requests (entity, first, stride, start, end).

    A request stands for every ``stride``-th page after ``first`` pages, of one date
    slice or, where start and end are null, of the whole list.  At most ``partitions``
    requests may be under way at once to stay within the budget.  Works on streams too.
    """
    cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))

    def fetch(batches):
        import pyarrow as pa

        schema = pa.schema([("entity", pa.string()), ("page", pa.int32()),
                            ("fetched_at", pa.timestamp("us")), ("body", pa.string())])
        for batch in batches:
            for row in batch.to_pylist():
                reader = _ListReader({"entity": row["entity"], "requestsPerSecond": requests_per_second},
                                     transport_factory)
                pages = _Slice(row["first"], row["stride"], row["start"], row["end"], partitions)
                for page in reader.read(pages):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v], f.type) for v, f in zip(page, schema)], schema=schema)

    return asked.mapInArrow(fetch, LIST_SCHEMA)


class _InvoiceReader(_SlicedReader):
    """Listed invoices; conditions on trans_date become the requests' date filter."""

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        day = dt.timedelta(days=1)
        for f in filters:
            if getattr(f, "attribute", None) == ("trans_date",):
                if isinstance(f, (EqualTo, GreaterThan, GreaterThanOrEqual)):
                    low = f.value + day if isinstance(f, GreaterThan) else f.value
                    self.start = max(self.start or "", low.isoformat())
                if isinstance(f, (EqualTo, LessThan, LessThanOrEqual)):
                    high = f.value - day if isinstance(f, LessThan) else f.value
                    self.end = min(self.end or "9999-12-31", high.isoformat())
            yield f  # Spark checks the dates again, whatever the API answers

    def read(self, partition: _Slice | None) -> Iterator[tuple]:
        if partition is None:  # no day meets the conditions
            return
        for *_, body in super().read(partition):
            for record in json.loads(body)["d"]:
                try:
                    date = dt.datetime.strptime(record.get("transDate") or "", "%d/%m/%Y").date()
                except ValueError:
                    date = None
                yield record.get("id"), record.get("number"), date


def read_invoices(spark: SparkSession, transport_factory: Callable, partitions: int = 1,
                  requests_per_second: float = 1.0, slice_days: int = 7) -> DataFrame:
    """The API's invoices (invoice_id, invoice_number, trans_date), asked for by date.

    ``.where("trans_date between ... and ...")`` reaches the API: only that span is
    requested, in slices of ``slice_days`` days.  With one end open, or none given, the
    whole list is read.  An invoice without a readable date has none.  Turns on the
    session's filter pushdown for Python sources.
    """
    cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))

    class AccountingInvoiceSource(DataSource):
        @classmethod
        def name(cls):
            return "accounting_invoices"

        def schema(self):
            return INVOICE_SCHEMA

        def reader(self, schema):
            return _InvoiceReader(self.options, transport_factory)

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(AccountingInvoiceSource)
    return spark.read.format("accounting_invoices").option("entity", "salesInvoice") \
        .option("partitions", partitions).option("requestsPerSecond", requests_per_second) \
        .option("sliceDays", slice_days).load()


def fetch_details(ids: DataFrame, transport_factory: Callable, partitions: int = 1,
                  requests_per_second: float = 10 / 3, retries: int = 2,
                  root: str = "") -> DataFrame:
    """One ``invoice_doc_fetches`` row per detail request for the ids in
    column ``invoice_id``; failed requests are rows too, retried up to
    ``retries`` times when the status is 429 or 5xx.  With ``root`` the document
    is that member of the answer."""
    cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
    pause = partitions / requests_per_second if requests_per_second > 0 else 0

    def fetch(batches):
        import pyarrow as pa

        transport = transport_factory()
        for batch in batches:
            out = {"invoice_id": [], "fetched_at": [], "http_status": [], "body": []}
            for invoice_id in batch.column("invoice_id").to_pylist():
                for attempt in range(retries + 1):
                    status, body = transport.request("GET", DETAIL_ENDPOINT, {"id": invoice_id})
                    out["invoice_id"].append(invoice_id)
                    out["fetched_at"].append(_now())
                    out["http_status"].append(status)
                    out["body"].append(_document(body, root) if status == 200 else None)
                    if pause:
                        time.sleep(pause)
                    if status != 429 and status < 500:
                        break
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("invoice_id", pa.int64()), ("fetched_at", pa.timestamp("us")),
                ("http_status", pa.int32()), ("body", pa.string())]))

    return ids.select("invoice_id").repartition(partitions, "invoice_id") \
        .mapInArrow(fetch, FETCH_SCHEMA)
