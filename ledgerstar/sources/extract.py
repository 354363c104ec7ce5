"""Landing a run's extract from the REST source: list pages, then invoice details.

What is to be asked for is written down first, as many small files, and read back as
a stream.  Its checkpoint records which requests have landed, so an extract that was
stopped goes on with the first request that has not.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerstar import schemas
from ledgerstar.operators.listing import invoice_listing_window
from ledgerstar.sources import rest_api
from ledgerstar.sources.store import Journal, TableStore, if_present
from ledgerstar.sources.tables import read_extract, table_path

SLICE_DAYS = 7
_REQUESTS = "entity string, first int, stride int, start string, end string"


def _list_requests(spark: SparkSession, start: dt.date, end: dt.date, partitions: int) -> DataFrame:
    """The master lists, each dealt to ``partitions`` requests, and the slices of the invoice list."""
    rows = [(spec.entity, k, partitions, None, None)
            for spec in schemas.MASTER_TABLES for k in range(partitions)]
    rows += [("salesInvoice", 0, 1, a.isoformat(), b.isoformat())
             for a, b in rest_api.date_slices(start, end, SLICE_DAYS)]
    return spark.createDataFrame(rows, _REQUESTS).coalesce(1)


def land_extract(spark: SparkSession, transport_factory: Callable, folder: str, start: dt.date,
                 end: dt.date, partitions: int = 1, requests_per_second: float = 1.0,
                 details_per_second: float = 10 / 3, detail_root: str = "",
                 details_per_file: int = 100) -> None:
    """Fetch the master lists and the invoices of [start, end]; write both extract tables.

    ``folder`` is new, or holds what a stopped extract of the same window has landed.
    That is not asked for again, but for the requests under way at the stop: at most
    ``partitions`` lists or date slices, or as many times ``details_per_file`` details.
    Each answer is in the tables once.  Read them with Spark, which leaves out the
    files of a step that was cut off.

    The details are asked for by the landed list.  A list page that keeps failing ends
    the extract before anything can be loaded; a failed detail is a row with its status.
    ``detail_root`` names the member that wraps a detail document, if one does.
    """
    progress = f"{folder.rstrip('/')}/_progress"
    steps = Journal(TableStore(spark, progress))
    window = f"{start} to {end}"
    begun = steps.done("extract", "window")
    if begun is None:
        if if_present(lambda: read_extract(spark, folder, "api_list_pages")) is not None:
            raise FileExistsError(f"{folder} holds another extract")
        steps.mark("extract", "window", window)
    elif begun != window:
        raise ValueError(f"{folder} holds the extract of {begun}")

    def land(table: str, asked: Callable[[], DataFrame], per_file: int,
             fetch: Callable[[DataFrame], DataFrame]) -> None:
        path = steps.done("extract", table)
        if path is None:
            path = f"{progress}/{table}-{uuid.uuid4().hex[:8]}"
            asked().write.option("maxRecordsPerFile", per_file).parquet(path)
            steps.mark("extract", table, path)
        requests = spark.readStream.schema(spark.read.parquet(path).schema) \
            .option("maxFilesPerTrigger", partitions).parquet(path)
        fetch(requests).writeStream.format("parquet").trigger(availableNow=True) \
            .option("checkpointLocation", f"{path}-landed") \
            .start(table_path(folder, table)).awaitTermination()

    land("api_list_pages", lambda: _list_requests(spark, start, end, partitions), 1,
         lambda asked: rest_api.fetch_lists(asked, transport_factory, partitions, requests_per_second))
    land("invoice_doc_fetches",
         lambda: invoice_listing_window(read_extract(spark, folder, "api_list_pages")).select("invoice_id"),
         details_per_file,
         lambda ids: rest_api.fetch_details(ids, transport_factory, partitions, details_per_second,
                                            root=detail_root))
