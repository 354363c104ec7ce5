"""Loading the warehouse: window replace, append and full refresh.

Invoice headers and lines are stored partitioned by the month of the header's
transaction date (lines without a stored header, and headers without a date,
sit in the NULL month).  A window replace rewrites only the months it touches:
the window's months, the months of the incoming documents, and the months of
stored rows that the incoming documents replace.  Everything is computed and
staged before anything is published; lines and headers are published in one
commit, and the journal lets a stopped run resume from its staged folders.

Each window replace keeps what it brings (its change).  If the tables have moved
on since a run was staged, the changes made meanwhile are applied again together
with its own, in the order of their run times, from the tables as they were: an
older run that finishes late never undoes a newer one.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar import schemas
from ledgerstar.functions.dates import in_window
from ledgerstar.operators import flatten, quality
from ledgerstar.sources.detail_fetches import chosen_documents
from ledgerstar.sources.store import PART, Journal, TablesChanged, TableStore, month_key

HEADERS = "invoice"
LINES = "invoice_detail"
HEADER_ORDER = ("invoice_id",)
LINE_ORDER = ("invoice_id", "detail_id")


_REFUSED = T.StructType([T.StructField("invoice_id", T.LongType()),
                         T.StructField("reason", T.StringType())])


class RunStopped(RuntimeError):
    """Raised when a run is stopped on purpose at a given step."""


def import_invoices(store: TableStore, headers: DataFrame, lines: DataFrame,
                    run_id: str = "import") -> None:
    """Store headers and lines in the month layout (a one-time conversion).

    Both are written by the tasks that find their months; months that are replaced
    later get their few files then.
    """
    h = headers.withColumn(PART, month_key("trans_date"))
    months = h.select("invoice_id", F.col(PART).alias("_m")).dropDuplicates(["invoice_id"])
    ln = lines.join(months, "invoice_id", "left").withColumnRenamed("_m", PART)
    lpath = store.stage(LINES, ln.select(*schemas.INVOICE_DETAIL.columns, PART), run_id, True,
                        LINE_ORDER, gather=False)
    hpath = store.stage(HEADERS, h.select(*schemas.INVOICE.columns, PART), run_id, True,
                        HEADER_ORDER, gather=False)
    with store.transaction(run_id):
        store.publish_full(LINES, lpath, run_id, True)
        store.publish_full(HEADERS, hpath, run_id, True)


def window_run_id(start: dt.date, end: dt.date, run_ts: dt.datetime) -> str:
    return f"window-{start:%Y%m%d}-{end:%Y%m%d}-{run_ts:%Y%m%d%H%M%S}"


@dataclass
class Change:
    """What a window replace brings: where its rows are kept, and its window."""

    start: str
    end: str
    run_ts: str
    headers: str            # incoming headers
    lines: str              # incoming lines, with the month of their header
    failed: str             # ids whose fetch failed

    def run_id(self) -> str:
        return window_run_id(dt.date.fromisoformat(self.start), dt.date.fromisoformat(self.end),
                             dt.datetime.fromisoformat(self.run_ts))

    def window(self) -> Column:
        return in_window(F.col("trans_date"), dt.date.fromisoformat(self.start),
                         dt.date.fromisoformat(self.end))

    def read(self, store: TableStore) -> tuple[DataFrame, DataFrame, DataFrame]:
        month = T.StructField(PART, T.StringType())
        return (store.spark.read.schema(schemas.INVOICE.struct()).parquet(self.headers),
                store.spark.read.schema(T.StructType([*schemas.INVOICE_DETAIL.struct(), month]))
                .parquet(self.lines),
                store.spark.read.schema("invoice_id bigint").parquet(self.failed))


def _keep_change(store: TableStore, fetches: DataFrame, start: dt.date, end: dt.date,
                 run_ts: dt.datetime, age_as_of: dt.date, run_id: str) -> Change:
    """Write the incoming rows and the failed ids of a run to the store."""
    # The chosen documents feed headers, lines and the failed ids: parse and
    # rank them once, and keep them in the shared checkpoint folder.
    docs = chosen_documents(fetches).checkpoint(eager=True)
    headers = flatten.invoice_headers(docs, run_ts, age_as_of)
    months = headers.select("invoice_id", month_key("trans_date").alias(PART))
    lines = flatten.explode_invoice_lines(fetches, run_ts, docs).join(months, "invoice_id", "left")
    failed = fetches.select("invoice_id").distinct() \
        .join(docs.select("invoice_id"), "invoice_id", "left_anti")
    return Change(start.isoformat(), end.isoformat(), run_ts.isoformat(), *(
        store.stage(f"window_{name}", df, run_id) for name, df in (
            ("headers", headers.select(*schemas.INVOICE.columns)),
            ("lines", lines.select(*schemas.INVOICE_DETAIL.columns, PART)), ("failed", failed))))


def id_ranges(ids: DataFrame, column: str, most: int = 64) -> list[tuple[int, int]]:
    """At most ``most`` ranges that hold all ids of a column and leave out their widest gaps.

    Ids rise with time and files are sorted by them, so a scan with these ranges as a
    filter skips nearly all old row groups.  The ids themselves stay on the cluster.
    """
    low, high = ids.agg(F.min(column), F.max(column)).first()
    if low is None:
        return []
    width = (high - low) // (16 * most) + 1
    cells = ids.groupBy(F.expr(f"({column} - {low}L) div {width}L").alias("cell")) \
        .agg(F.min(column), F.max(column)).orderBy("cell").collect()  # 16 * most at most
    ends = [(a, b) for _, a, b in cells]
    gaps = sorted(range(1, len(ends)), key=lambda i: ends[i - 1][1] - ends[i][0])[:most - 1]
    cuts = [0, *sorted(gaps), len(ends)]
    return [(ends[a][0], ends[b - 1][1]) for a, b in zip(cuts, cuts[1:])]


def _among(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows of a stored table whose id is among ``ids``, without a scan of all of it."""
    ranges = [F.col(column).between(a, b) for a, b in id_ranges(ids, column)]
    return df.where(reduce(Column.__or__, ranges, F.lit(False))).join(ids, column, "left_semi")


def _touched_months(store: TableStore, change: Change) -> DataFrame:
    """Months (column m) of window rows, stored copies of incoming ids, incoming rows,
    and stored lines that are removed or superseded by a new line id."""
    incoming_h, incoming_l, failed = change.read(store)
    in_months = {m for m in store.parts(HEADERS) if change.start[:7] <= m <= change.end[:7]}
    window = store.read_parts(HEADERS, schemas.INVOICE.struct(), in_months).where(change.window())
    stored_h = store.read_parts(HEADERS, schemas.INVOICE.struct(), None)
    # A line counts where it is stored: its header may have come or moved since.
    stored_l = store.read_parts(LINES, schemas.INVOICE_DETAIL.struct(), None)
    incoming_ids = incoming_h.select("invoice_id").distinct()
    replaced = incoming_ids.unionByName(
        window.select("invoice_id").join(failed, "invoice_id", "left_anti")).distinct()
    return reduce(DataFrame.union, [
        window.select(PART), _among(stored_h, incoming_ids, "invoice_id").select(PART),
        _among(stored_l, replaced, "invoice_id").select(PART),
        _among(stored_l, incoming_l.select("detail_id").distinct(), "detail_id").select(PART),
        incoming_h.select(month_key("trans_date"))]).distinct().withColumnRenamed(PART, "m")


def _applied(headers: DataFrame, lines: DataFrame, change: Change,
             store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Headers and lines (of the touched months) after one more change."""
    incoming_h, incoming_l, failed = change.read(store)
    window_ids = headers.where(change.window()).select("invoice_id") \
        .join(failed, "invoice_id", "left_anti")
    replaced = incoming_h.select("invoice_id").unionByName(window_ids).distinct()
    return (replaced_headers(headers, incoming_h, failed, dt.date.fromisoformat(change.start),
                             dt.date.fromisoformat(change.end)),
            replaced_lines(lines, incoming_l, replaced))


def _stage_changes(store: TableStore, journal: Journal, begun: int, changes: list[Change],
                   run_id: str) -> dict:
    """Write the touched months of both tables as ``changes`` leave them, from commit ``begun`` on.

    A run that was staged from the same commit has noted its months; the stored tables
    are searched for those of the others only.
    """
    base = store.at(begun) if begun != store.head() else store
    months, searched = set(), []
    for change in changes:
        noted = json.loads(journal.done(change.run_id(), "staged") or "{}")
        if noted.get("begun") == begun:
            months |= set(noted["months"])
        else:
            searched.append(_touched_months(base, change))
    if searched:
        months |= {r.m for r in reduce(DataFrame.union, searched).distinct().collect()}
    state = (base.read_parts(HEADERS, schemas.INVOICE.struct(), months).drop(PART),
             base.read_parts(LINES, schemas.INVOICE_DETAIL.struct(), months))
    for change in sorted(changes, key=lambda c: c.run_ts):
        state = _applied(*state, change, store)
    headers, lines = state
    return {"months": sorted(months, key=str),
            "lines": store.stage(LINES, lines, run_id, partitioned=True, sort_by=LINE_ORDER),
            "headers": store.stage(HEADERS, headers.withColumn(PART, month_key("trans_date")), run_id,
                                   partitioned=True, sort_by=HEADER_ORDER)}


def _to_replay(store: TableStore, journal: Journal, begun: int, own: Change) -> list[Change]:
    """The changes made since commit ``begun``, if any of them is newer than ``own``; else none."""
    held, before = set(store.runs()), set(store.log.read(begun)["runs"]) if begun else set()
    known, other, made = before, not before <= held, []
    for number in range(begun + 1, store.head() + 1):
        commit = store.log.read(number)
        new = [r for r in commit["runs"] if r not in known and r in held]
        if any(commit["tables"].get(t, {}).get("since") == number for t in (HEADERS, LINES)):
            found = [c for c in (journal.done(r, "change") for r in new) if c]
            other |= not found
            made += [Change(**json.loads(c)) for c in found]
        known = known | set(new)
    if not any(c.run_ts > own.run_ts for c in made):
        return []
    if other:
        raise TablesChanged("newer runs and other loads have changed the invoices since this run "
                            "was staged; they cannot be told apart")
    return made


def replaced_headers(stored: DataFrame, incoming: DataFrame, failed: DataFrame,
                     start: dt.date, end: dt.date) -> DataFrame:
    """Incoming headers, plus stored ones that are not incoming and are outside
    the window, undated, or in the window but failed to fetch."""
    ids = incoming.select("invoice_id").distinct()
    failed_flag = failed.select("invoice_id", F.lit(True).alias("_failed"))
    keep = stored.join(ids, "invoice_id", "left_anti").join(failed_flag, "invoice_id", "left")
    keep = keep.where(~in_window(F.col("trans_date"), start, end)
                      | F.col("_failed").isNotNull()).drop("_failed")
    return keep.unionByName(incoming.select(*keep.columns))


def replaced_lines(stored: DataFrame, incoming: DataFrame, replaced_ids: DataFrame) -> DataFrame:
    """Stored lines of invoices not replaced (orphans included), minus any line
    id that a new line carries, plus the new lines."""
    keep = stored.join(replaced_ids, "invoice_id", "left_anti") \
        .join(incoming.select("detail_id").distinct(), "detail_id", "left_anti")
    return keep.unionByName(incoming.select(*keep.columns))


def window_replace(store: TableStore, fetches: DataFrame, start: dt.date, end: dt.date,
                   run_ts: dt.datetime, age_as_of: dt.date, stop_after: str | None = None) -> dict:
    """Replace the stored invoices of [start, end] with the fetched documents.

    Failed ids and rejected documents are written to the ``window_report``
    table.  Returns the run id, the months rewritten and whether a stopped run
    was resumed.  ``stop_after`` ('change_kept' or 'staged') stops the run
    there, as a crash would.
    """
    journal = Journal(store)
    run_id = window_run_id(start, end, run_ts)
    found = journal.done(run_id, "staged")
    if run_id in store.runs():
        return {"run_id": run_id, "months": set(json.loads(found)["months"]), "resumed": True}
    kept = journal.done(run_id, "change")
    if kept is None:
        own = _keep_change(store, fetches, start, end, run_ts, age_as_of, run_id)
        journal.mark(run_id, "change", json.dumps(asdict(own)))
    else:
        own = Change(**json.loads(kept))
    if stop_after == "change_kept":
        raise RunStopped(run_id)
    while True:
        versions = [store.version(HEADERS), store.version(LINES)]
        staged = json.loads(found) if found else None
        if staged is None or staged["versions"] != versions:
            newer = _to_replay(store, journal, staged["begun"], own) if staged else []
            begun = staged["begun"] if newer else store.head()
            staged = _stage_changes(store, journal, begun, [own, *newer], run_id) \
                | {"versions": versions, "begun": begun}
            staged["report"] = store.stage("window_report", _window_report(fetches, own, store), run_id)
            journal.mark(run_id, "staged", json.dumps(staged))
        if stop_after == "staged":
            raise RunStopped(run_id)
        try:
            with store.transaction(run_id):
                if [store.version(HEADERS), store.version(LINES)] != versions:
                    raise TablesChanged("changed while this run was staged")
                months = set(staged["months"])
                store.publish_full("window_report", staged["report"], run_id)
                store.publish_parts(LINES, staged["lines"], months, run_id)
                store.publish_parts(HEADERS, staged["headers"], months, run_id)
            return {"run_id": run_id, "months": months, "resumed": kept is not None}
        except TablesChanged:
            if store.changing:  # the whole of which this run is a part must begin anew
                raise
            found = json.dumps(staged)


def _window_report(fetches: DataFrame, change: Change, store: TableStore) -> DataFrame:
    """Ids whose fetch failed (their stored rows are kept) and every rejected fetch or line element."""
    failed = change.read(store)[2].select(F.lit("failed_fetch").alias("kind"),
                                          F.col("invoice_id").alias("ref"),
                                          F.lit(None).cast("int").alias("position"))
    rejects = flatten.reject_split(fetches.sparkSession.createDataFrame(
        [], schemas.API_LIST_PAGES), fetches).where(F.col("source") == "detail")
    return failed.unionByName(rejects.select(F.col("reason").alias("kind"), "ref", "position"))


def refresh_open_invoices(store: TableStore, fetches: DataFrame, run_ts: dt.datetime,
                          age_as_of: dt.date) -> DataFrame:
    """Replace every stored invoice that has an open amount by its newly fetched document.

    Returns the ids replaced.  Open invoices without a usable document stay as they
    are, and documents of other invoices are ignored.  Only the months that an open
    invoice leaves or enters are rewritten; running it again changes nothing.
    """
    run_id = f"open-{run_ts:%Y%m%d%H%M%S}"
    if run_id not in store.runs():
        headers = store.read_parts(HEADERS, schemas.INVOICE.struct(), None)
        lines = store.read_parts(LINES, schemas.INVOICE_DETAIL.struct(), None)
        asked = headers.where("outstanding > 0").select("invoice_id")
        docs = chosen_documents(fetches).join(asked, "invoice_id", "left_semi").checkpoint(eager=True)
        ids = docs.select("invoice_id")
        new_h = flatten.invoice_headers(docs, run_ts, age_as_of).withColumn(PART, month_key("trans_date"))
        new_l = flatten.explode_invoice_lines(fetches, run_ts, docs) \
            .join(new_h.select("invoice_id", PART), "invoice_id", "left")
        months = {r[0] for r in reduce(DataFrame.union, [
            new_h.select(PART), headers.join(ids, "invoice_id", "left_semi").select(PART),
            lines.join(ids, "invoice_id", "left_semi").select(PART)]).distinct().collect()}
        paths = {}
        for name, spec, new, order in ((LINES, schemas.INVOICE_DETAIL, new_l, LINE_ORDER),
                                       (HEADERS, schemas.INVOICE, new_h, HEADER_ORDER)):
            kept = store.read_parts(name, spec.struct(), months).join(ids, "invoice_id", "left_anti")
            paths[name] = store.stage(name, kept.select(*spec.columns, PART).unionByName(
                new.select(*spec.columns, PART)), run_id, partitioned=True, sort_by=order)
        report = store.stage("open_refreshed", ids, run_id)
        with store.transaction(run_id):
            for name, path in paths.items():
                store.publish_parts(name, path, months, run_id)
            store.publish_full("open_refreshed", report, run_id)
    return store.read("open_refreshed", T.StructType([T.StructField("invoice_id", T.LongType())]))


def append_headers(store: TableStore, incoming: DataFrame, run_id: str) -> DataFrame:
    """Append incoming headers whose ids are not stored yet; returns the refused
    incoming rows (ids already stored).  Empty input changes nothing."""
    stored_ids = store.read(HEADERS, schemas.INVOICE.struct()).select("invoice_id")
    fresh = incoming.join(stored_ids, "invoice_id", "left_anti")
    refused = incoming.join(stored_ids, "invoice_id", "left_semi")
    report = store.stage("append_refused", refused.select(
        "invoice_id", F.lit("already_stored").alias("reason")), run_id)
    store.publish_full("append_refused", report, run_id)
    path = store.stage(HEADERS, fresh.withColumn(PART, month_key("trans_date"))
                       .select(*schemas.INVOICE.columns, PART), run_id, partitioned=True)
    if store.exists(LINES):
        _move_orphans(store, fresh, run_id)
    store.publish_append(HEADERS, path, run_id)
    return store.read("append_refused", _REFUSED)


def _move_orphans(store: TableStore, headers: DataFrame, run_id: str) -> None:
    """Move stored lines without a header to the months of headers about to come."""
    if None not in {None if p == "NULL" else p for p in store.parts(LINES)}:
        return
    orphans = store.read_parts(LINES, schemas.INVOICE_DETAIL.struct(), {None}).drop(PART)
    months = headers.filter("trans_date is not null").dropDuplicates(["invoice_id"]) \
        .select("invoice_id", month_key("trans_date").alias(PART))
    moved = orphans.join(months, "invoice_id").select(*schemas.INVOICE_DETAIL.columns, PART)
    added = store.stage(LINES, moved, run_id, partitioned=True, sort_by=LINE_ORDER)
    if not store.written[LINES]:
        return
    left = orphans.join(months, "invoice_id", "left_anti") \
        .select(*schemas.INVOICE_DETAIL.columns, F.lit(None).cast("string").alias(PART))
    store.publish_parts(LINES, store.stage(LINES, left, run_id, partitioned=True,
                                           sort_by=LINE_ORDER), {None}, run_id, added)


def latest_per_key(rows: DataFrame, spec) -> DataFrame:
    """One row per key: identical repeats collapse, then the row from the
    highest page and the later position in it wins."""
    from pyspark.sql import Window

    w = Window.partitionBy(spec.key).orderBy(F.col("_page").desc_nulls_last(),
                                             F.col("_position").desc_nulls_last())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1) \
        .select(*spec.columns)


def stage_masters(store: TableStore, pages: DataFrame, fetches: DataFrame,
                  run_ts: dt.datetime, age_as_of: dt.date, run_id: str) -> tuple:
    """Validate and write the five master entities and the quarantine; publish nothing."""
    entities = [s.entity for s in schemas.MASTER_TABLES]
    masters = quality.classify_all(
        quality.batch_units(pages, fetches, run_ts, age_as_of, entities))
    q = quality.quarantine(masters)
    qpath = store.stage("quarantine", q, run_id)
    staged = []
    for spec in schemas.MASTER_TABLES:
        rows = latest_per_key(quality.loadable(masters[spec.entity]), spec)
        path = store.stage(spec.stored, rows, run_id)
        staged.append((spec, path, store.written[spec.stored]))
    return staged, qpath, q.schema


def publish_masters(store: TableStore, masters: tuple, run_id: str) -> None:
    """Make what ``stage_masters`` wrote the current tables."""
    staged, qpath, _ = masters
    for spec, path, _ in staged:
        store.publish_full(spec.stored, path, run_id)
    store.publish_full("quarantine", qpath, run_id)


def master_full_refresh(store: TableStore, pages: DataFrame, fetches: DataFrame,
                        run_ts: dt.datetime, age_as_of: dt.date, run_id: str) -> DataFrame:
    """Validate the five master entities and replace each stored table in full.

    Returns rows loaded and quarantined per entity; quarantined units are
    written to the ``quarantine`` table with their reason and source record.
    """
    masters = stage_masters(store, pages, fetches, run_ts, age_as_of, run_id)
    publish_masters(store, masters, run_id)
    staged, _, schema = masters
    spark = pages.sparkSession
    out = spark.createDataFrame([(spec.entity, n) for spec, _, n in staged],
                                "entity string, rows_loaded bigint")
    quarantined = store.read("quarantine", schema).groupBy("entity") \
        .agg(F.count(F.lit(1)).alias("rows_quarantined"))
    return out.join(quarantined, "entity", "left").select(
        "entity", F.col("rows_loaded").cast("bigint"),
        F.coalesce(F.col("rows_quarantined"), F.lit(0)).cast("bigint").alias("rows_quarantined"))


def sync_stored_totals(store: TableStore, run_id: str) -> DataFrame:
    """Recompute the stored headers' totals from their lines and publish the
    updated header table (every month is rewritten)."""
    from ledgerstar.operators import billing

    headers = store.read(HEADERS, schemas.INVOICE.struct())
    lines = store.read(LINES, schemas.INVOICE_DETAIL.struct())
    synced = billing.sync_header_totals(headers, billing.invoice_totals(lines))
    updated = headers.drop("sub_total", "total_amount", "outstanding") \
        .join(synced.drop("status"), "invoice_id") \
        .select(*schemas.INVOICE.columns).withColumn(PART, month_key("trans_date"))
    path = store.stage(HEADERS, updated, run_id, partitioned=True)
    store.publish_full(HEADERS, path, run_id, partitioned=True)
    return store.read(HEADERS, schemas.INVOICE.struct())
