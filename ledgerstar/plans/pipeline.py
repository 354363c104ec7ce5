"""End-to-end runs: mart build, fact month refresh, weekly run and backfill.

All of them work on a ``TableStore`` (stored tables with atomic publish), so a
failed step leaves the published tables as they were.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar import schemas
from ledgerstar.config import RunParams
from ledgerstar.functions.json import day_first_date
from ledgerstar.operators import flatten, load, marts
from ledgerstar.operators.listing import invoice_listing_window
from ledgerstar.sources.detail_fetches import chosen_documents
from ledgerstar.sources.store import ALL, PART, Journal, TableStore, month_key
from ledgerstar.sources.tables import Warehouse

log = logging.getLogger(__name__)

DIMENSIONS = ("dim_branch", "dim_customer", "dim_item", "dim_warehouse", "dim_date")
STORED_NAME = {t.name: t.stored for t in schemas.RAW_TABLES}  # raw table -> name in a store


class StoredRaw:
    """The raw tables as currently published in a store (the Star's input)."""

    def __init__(self, store: TableStore):
        self.store = store

    def raw(self, name: str) -> DataFrame:
        return self.store.read(STORED_NAME[name], schemas.BY_NAME[name].struct())

    branch = property(lambda self: self.raw("raw_branch"))
    warehouse = property(lambda self: self.raw("raw_warehouse"))
    customer_category = property(lambda self: self.raw("raw_customer_category"))
    item_category = property(lambda self: self.raw("raw_item_category"))
    customer = property(lambda self: self.raw("raw_customer"))
    item = property(lambda self: self.raw("raw_item"))
    invoice = property(lambda self: self.raw("raw_invoice"))
    invoice_detail = property(lambda self: self.raw("raw_invoice_detail"))


def stage_fact(store: TableStore, star: marts.Star, run_id: str, gather: bool = False) -> str:
    """Write the fact by header month; see ``TableStore.stage`` for ``gather``."""
    lines = star.fact_lines().withColumn(PART, month_key("natural_inv_date_id"))
    return store.stage("fact_sales", lines, run_id, True, ("detail_id",), gather,
                       lambda df: star.fact_rows(df, (PART,)))


def build_marts(spark: SparkSession, store: TableStore, run: RunParams, run_id: str) -> DataFrame:
    """Rebuild the five dimensions and the fact in full from the stored raw
    tables; each mart is replaced in full.  Returns each mart's row count."""
    star = marts.Star(spark, StoredRaw(store), run.run_ts, run.calendar_start, run.calendar_end)
    # Staging is exposed as views, as BI and ad-hoc SQL expect to find it.
    for view, df in star.staging().items():
        df.createOrReplaceTempView(view)
    staged = []
    for name in DIMENSIONS:
        staged.append((name, store.stage(name, getattr(star, name)(), run_id), False))
    staged.append(("fact_sales", stage_fact(store, star, run_id), True))
    with store.transaction(run_id):
        for name, path, partitioned in staged:
            store.publish_full(name, path, run_id, partitioned)
    return spark.createDataFrame([(name, store.written[name]) for name, _, _ in staged],
                                 "mart string, row_count bigint")


def fact_schema(spark: SparkSession):
    from pyspark.sql import types as T

    return T.StructType([
        T.StructField("id", T.StringType()), T.StructField("detail_nk", T.LongType()),
        *[T.StructField(k, T.StringType()) for k in marts.FACT_KEYS],
        *[T.StructField(m, schemas.DEC) for m in
          ("quantity", "unit_ratio", "unit_price", "gross_amount", "sales_amount")],
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ])


def read_fact(store: TableStore) -> DataFrame:
    return store.read("fact_sales", fact_schema(store.spark))


def refresh_fact_months(spark: SparkSession, store: TableStore, months: set, run: RunParams,
                        run_id: str) -> None:
    """Rewrite only the fact rows of the given header months."""
    class _Months(StoredRaw):
        def raw(self, name):
            if name in ("raw_invoice", "raw_invoice_detail"):
                return self.store.read_parts(STORED_NAME[name], schemas.BY_NAME[name].struct(),
                                             months).drop(PART)
            return super().raw(name)

    star = marts.Star(spark, _Months(store), run.run_ts, run.calendar_start, run.calendar_end)
    store.publish_parts("fact_sales", stage_fact(store, star, run_id, gather=True), months, run_id)


def adopt_raw(store: TableStore, source_dir: str, names) -> None:
    """Publish raw tables of a folder into the store as they are (no copy)."""
    from ledgerstar.sources.tables import table_path

    for name in names:
        store.adopt(STORED_NAME[name], table_path(source_dir, name))


def open_warehouse(spark: SparkSession, root: str, tables_dir: str,
                   history: bool = True) -> TableStore:
    """The warehouse in folder ``root``, which runs build on one after the other.

    The stored invoices of ``tables_dir`` are taken over the first time only
    (never without ``history``), and so is its branch list.
    """
    store = TableStore(spark, root)
    journal = Journal(store)
    source = Warehouse(spark, tables_dir)
    if history and journal.done("history", "imported") is None:
        load.import_invoices(store, source.invoice, source.invoice_detail)
        journal.mark("history", "imported")
    if not store.exists("branch"):
        store.publish_full("branch", store.stage("branch", source.branch, "branches"), "branches")
    return store


WEEKLY_TABLES = ("customer_category", "item_category", "warehouse", "customer", "item",
                 "invoice", "invoice_detail", *DIMENSIONS, "fact_sales")


RAW_OF_STORED = {v: k for k, v in STORED_NAME.items()}


def read_any(store: TableStore, name: str, months: set | None = None) -> DataFrame:
    """A stored table with its declared schema when it is a raw table; with ``months``,
    the rows of a partitioned one stored in these."""
    if name in RAW_OF_STORED or name == "fact_sales":
        schema = schemas.BY_NAME[RAW_OF_STORED[name]].struct() if name in RAW_OF_STORED \
            else fact_schema(store.spark)
        return store.read_parts(name, schema, months).select(*schema.fieldNames())
    return store.spark.read.parquet(*[p for _, p in store.entries(name) if p])


def table_row_counts(store: TableStore, names) -> DataFrame:
    counts = []
    for name in names:
        df = read_any(store, name)
        counts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def weekly_run(spark: SparkSession, store: TableStore, pages: DataFrame, fetches: DataFrame,
               run: RunParams, branches: DataFrame | None = None) -> DataFrame:
    """Master full refresh, invoice window replace, then a full mart rebuild.

    ``branches`` is the current branch list, which no extract brings.  All tables
    appear in one commit: readers find every table old or every table new, and a run
    that fails changes none.
    """
    run_id = f"weekly-{run.run_ts:%Y%m%d%H%M%S}"
    with store.transaction(run_id):
        if branches is not None:
            store.publish_full("branch", store.stage("branch", branches, run_id), run_id)
        load.publish_masters(store, load.stage_masters(store, pages, fetches, run.run_ts,
                                                       run.age_as_of, run_id), run_id)
        load.window_replace(store, fetches, run.window_start, run.window_end, run.run_ts,
                            run.age_as_of)
        build_marts(spark, store, run, run_id)
    return table_row_counts(store, WEEKLY_TABLES)


def _digests(rows: DataFrame) -> DataFrame:
    """128 bits for each row, taken from all columns; NULL equals NULL and no value."""
    cells = [cell for c in rows.columns for cell in (F.col(c).isNull(), F.col(c))]
    return rows.select(F.xxhash64(*cells).alias("_a"), F.xxhash64(F.lit(1), *cells).alias("_b"))


def new_row_counts(before: TableStore, later: dict[str, TableStore], name: str) -> dict[str, int]:
    """For each later state, the rows of the table that equal no row it had before.

    All columns are compared, by a digest, so that no whole row travels.  Rows in folders
    that the table had before are not new.
    """
    old = set(before.entries(name))
    rows = _digests(read_any(before, name)).withColumn("_state", F.lit(-1))
    changed = {state: {part for part, _ in set(now.entries(name)) - old} for state, now in later.items()}
    states = [state for state, parts in changed.items() if parts]
    if not states:
        return dict.fromkeys(later, 0)
    for number, state in enumerate(states):
        months = None if ALL in changed[state] else {None if p == "NULL" else p for p in changed[state]}
        rows = rows.unionByName(_digests(read_any(later[state], name, months))
                                .withColumn("_state", F.lit(number)))
    counts = rows.groupBy("_a", "_b").agg(
        F.min("_state").alias("_first"),
        *[F.count_if(F.col("_state") == n).alias(f"_{n}") for n in range(len(states))]) \
        .where("_first >= 0").agg(*[F.coalesce(F.sum(f"_{n}"), F.lit(0)) for n in range(len(states))]).first()
    return dict.fromkeys(later, 0) | dict(zip(states, counts))


def fetches_dated(fetches: DataFrame, until: dt.date) -> tuple[DataFrame, DataFrame]:
    """The fetches of invoices dated up to ``until``, and those of all others.

    Ids without a usable document are in both, so each run sees them fail.
    """
    early = F.coalesce(day_first_date(F.col("doc"), "transDate") <= until, F.lit(False))
    dated = chosen_documents(fetches).select("invoice_id", early.alias("_early")) \
        .checkpoint(eager=True)
    return tuple(fetches.join(dated.where(other), "invoice_id", "left_anti").select(fetches.columns)
                 for other in (~F.col("_early"), F.col("_early")))


def new_warehouse(spark: SparkSession, store: TableStore, pages: DataFrame, fetches: DataFrame,
                  run: RunParams) -> DataFrame:
    """Fill an empty warehouse from an extract and build its marts; rows per table.

    Only listed invoices are loaded.  An entity that fails stays empty, its error
    is logged, and the marts are built from the others.
    """
    listed = invoice_listing_window(pages).select("invoice_id")
    wanted = fetches.join(listed, "invoice_id", "left_semi").select(fetches.columns)
    for row in backfill(spark, store, lambda: pages, lambda: wanted, run).collect():
        log.info("%s: %s, %s rows", row.entity, row.status, row.rows_loaded)
    build_marts(spark, store, run, f"new-{run.run_ts:%Y%m%d%H%M%S}")
    return table_row_counts(store, WEEKLY_TABLES)


def date_slices(start: dt.date, end: dt.date, months: int = 1) -> list[tuple[dt.date, dt.date]]:
    """Disjoint inclusive slices covering [start, end], ``months`` long each."""
    slices = []
    cur = start
    while cur <= end:
        y, m = divmod(cur.month - 1 + months, 12)
        nxt = dt.date(cur.year + y, m + 1, 1)
        last = min(end, nxt - dt.timedelta(days=1))
        slices.append((cur, last))
        cur = last + dt.timedelta(days=1)
    return slices


def backfill(spark: SparkSession, store: TableStore, pages_reader, fetches_reader,
             run: RunParams, slice_months: int = 36) -> DataFrame:
    """Load every entity into its target on its own; one failing entity does
    not stop the others.  Masters are replaced in full; invoices and lines are
    appended by key, so a rerun loads no id twice.

    ``pages_reader`` and ``fetches_reader`` return the extracts (and may raise).
    """
    from ledgerstar.operators import quality

    results = []
    run_id = f"backfill-{run.run_ts:%Y%m%d%H%M%S}"
    units = None
    for spec in schemas.MASTER_TABLES:
        try:
            pages = pages_reader()
            units = quality.batch_units(pages, _empty_fetches(spark), run.run_ts, run.age_as_of,
                                        [spec.entity])
            rows = load.latest_per_key(quality.loadable(units[spec.entity]), spec)
            path = store.stage(spec.stored, rows, f"{run_id}-{spec.entity}")
            store.publish_full(spec.stored, path, f"{run_id}-{spec.entity}")
            results.append((spec.entity, "loaded", store.written[spec.stored]))
        except Exception:  # the entity fails on its own
            log.exception("backfill of %s failed", spec.entity)
            results.append((spec.entity, "failed", 0))
    # Invoices and their lines load slice by slice (disjoint date slices of
    # the range, then one slice for documents dated outside it or undated),
    # each slice appended by key, so a rerun or an overlapping run loads no id
    # twice.
    slices = date_slices(run.window_start, run.window_end, months=slice_months)
    for entity, spec, key in (("invoice", schemas.INVOICE, "invoice_id"),
                              ("invoiceDetail", schemas.INVOICE_DETAIL, "detail_id")):
        name, total = STORED_NAME[spec.name], 0
        try:
            fetches = fetches_reader()
            docs = chosen_documents(fetches)
            heads = flatten.invoice_headers(docs, run.run_ts, run.age_as_of)
            if entity == "invoiceDetail":
                dates = heads.select("invoice_id", F.col("trans_date").alias("_date"))
                rows = flatten.explode_invoice_lines(fetches, run.run_ts, docs) \
                    .join(dates.dropDuplicates(["invoice_id"]), "invoice_id", "left")
            else:
                rows = heads.withColumn("_date", F.col("trans_date"))
            # A row without a key cannot repeat another.
            rows = rows.dropDuplicates([key]).filter(F.col(key).isNotNull()) \
                .unionByName(rows.filter(F.col(key).isNull()))
            rows = rows.checkpoint(eager=True)
            total = store.read(name, spec.struct()).count() if store.exists(name) else 0
            month = F.date_format("_date", "yyyy-MM")
            in_range = F.col("_date").between(run.window_start, run.window_end)
            for n, (a, b) in enumerate([*slices, (None, None)]):
                part = rows.where(F.col("_date").between(a, b)) if a is not None \
                    else rows.where(~F.coalesce(in_range, F.lit(False)))
                stored = store.read(name, spec.struct()).select(key)
                fresh = part.join(stored, key, "left_anti").withColumn(PART, month)
                slice_id = f"{run_id}-{entity}-{n}"
                path = store.stage(name, fresh.select(*spec.columns, PART), slice_id, True)
                store.publish_append(name, path, slice_id)
                total += store.written[name]
            results.append((entity, "loaded", total))
        except Exception:  # earlier slices stay loaded
            log.exception("backfill of %s failed", entity)
            results.append((entity, "failed", total))
    return spark.createDataFrame(results, "entity string, status string, rows_loaded bigint")


def _empty_fetches(spark):
    return spark.createDataFrame([], schemas.INVOICE_DOC_FETCHES)
