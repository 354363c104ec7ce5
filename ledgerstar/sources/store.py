"""Stored tables with one atomic commit for all of them.

Parquet has no DELETE or MERGE, and a job must never overwrite a folder that
the same plan reads.  So a stored table is a set of immutable data folders, and
a commit is one small file that lists the folders of every table.  Writing
stages new data folders; publishing adds a commit, which either lists new
folders for a whole table (full replace) or swaps the folders of some
partitions only (partition replace).  What is published inside one
``transaction`` appears in one commit: readers see all old tables or all new
ones, and a run that stops before leaves every table unchanged.

A commit is refused if another writer has changed the same tables since the
transaction began.  Earlier commits stay readable (``at``), and ``restore``
takes all tables back to one of them.

Tables partitioned by month keep one folder per ``load_month`` value
('yyyy-MM', or NULL for rows without a month).  Replaced folders are left in
place; they stop being read once a newer commit is published, and
``ledgerstar.sources.cleanup`` finds those that nobody needs any more.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar.sources.commit_log import CommitLog

log = logging.getLogger(__name__)

PART = "load_month"
ALL = "*"  # the part value of an unpartitioned folder
_NULL = "__HIVE_DEFAULT_PARTITION__"
_EMPTY = {"runs": [], "tables": {}}


class TablesChanged(RuntimeError):
    """Another writer has changed the tables since this one began."""


def if_present(read) -> DataFrame | None:
    """What ``read()`` returns, or None if its folder does not exist.

    Any other failure is raised: data that cannot be read is not empty.
    """
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class TableStore:
    """The stored tables below one root folder, as of the latest commit or of ``number``."""

    def __init__(self, spark: SparkSession, root: str, number: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/_commits")
        self._number = number
        self._begun: tuple[int, dict] | None = None     # where the open transaction began
        self._changed: dict[str, list] = {}             # what it has published so far
        self._runs: list[str] = []
        self._moment: dt.datetime | None = None         # when it takes effect; None: now
        self.made: set[str] = set()                     # data folders that this object has written
        # Rows written by the last staging of each table, counted while writing.
        self.written: dict[str, int] = {}

    # --- commits --------------------------------------------------------------

    @property
    def changing(self) -> bool:
        """Whether a transaction is open."""
        return self._begun is not None

    def head(self) -> int:
        """The number of the commit that is read; 0 if there is none."""
        if self._begun:
            return self._begun[0]
        return self._number if self._number is not None else max(self.log.numbers(), default=0)

    def _state(self) -> dict:
        number = self.head()
        return self.log.read(number) if number else _EMPTY

    def at(self, number: int) -> TableStore:
        """The tables as commit ``number`` left them, for reading."""
        return TableStore(self.spark, self.root, number)

    def runs(self) -> list[str]:
        """The runs whose changes the tables hold."""
        return [*self._state()["runs"], *self._runs]

    @contextmanager
    def transaction(self, run_id: str, moment: dt.datetime | None = None) -> Iterator[None]:
        """Publish everything inside in one commit, or nothing if it fails.

        The commit counts as made at ``moment`` (UTC; now by default).

        Inside, reads see what was published so far.  A transaction within another
        one is part of it.
        """
        if self._begun:
            self._runs += [run_id] if run_id not in self._runs else []
            yield
            return
        number = self.head()
        self._begun, self._runs = (number, self.log.read(number) if number else _EMPTY), [run_id]
        self._moment = moment
        try:
            yield
            if self._changed:
                self._commit()
        finally:
            self._begun, self._changed, self._runs = None, {}, []

    def _commit(self) -> None:
        begun = self._begun[1]["tables"]
        number, state = self._begun
        while True:
            tables = {n: {"since": number + 1, "parts": parts} for n, parts in self._changed.items()}
            new = {"runs": [r for r in state["runs"] if r not in self._runs] + self._runs,
                   "tables": state["tables"] | tables, "time": _time(self._moment)}
            if self.log.create(number + 1, new):
                return
            number = max(self.log.numbers())
            state = self.log.read(number)
            moved = [n for n in self._changed if state["tables"].get(n) != begun.get(n)]
            if moved:
                raise TablesChanged(f"changed by another run: {', '.join(sorted(moved))}")

    def restore(self, number: int) -> None:
        """Take all tables back to what commit ``number`` left, in one new commit."""
        head, state = self.head(), self.log.read(number) if number else _EMPTY
        if not self.log.create(head + 1, state | {"time": _time()}):
            raise TablesChanged("a run has published meanwhile")

    def entries(self, name: str) -> list[tuple[str, str]]:
        """(part, path) of the table's folders; empty if never published."""
        parts = self._changed.get(name) or self._state()["tables"].get(name, {}).get("parts", [])
        return [tuple(p) for p in parts]

    def version(self, name: str) -> int:
        """The commit that last changed the table; 0 if never published."""
        return self._state()["tables"].get(name, {}).get("since", 0)

    def exists(self, name: str) -> bool:
        return bool(self.entries(name))

    def _publish(self, name: str, entries: list[tuple[str, str]], run_id: str) -> None:
        with self.transaction(run_id):
            # An empty table is one empty-marker entry.
            self._changed[name] = [list(e) for e in entries] or [[ALL, ""]]

    # --- reading ----------------------------------------------------------------

    def _frames(self, name: str, schema: T.StructType, wanted: set | None) -> list[DataFrame]:
        """One scan per data folder, pruned to the months that folder still
        holds in the current version (and to ``wanted`` months, if given)."""
        with_part = T.StructType(schema.fields + [T.StructField(PART, T.StringType())])
        folders: dict[str, set] = {}
        frames = []
        for part, path in self.entries(name):
            if not path:
                continue
            if part == ALL:
                if wanted is not None:
                    raise ValueError(f"{name} is not partitioned by month")
                frames.append(self.spark.read.schema(schema).parquet(path)
                              .withColumn(PART, F.lit(None).cast("string")))
                continue
            folders.setdefault(path.rsplit(f"/{PART}=", 1)[0], set()).add(part)
        for folder, parts in sorted(folders.items()):
            keep = parts if wanted is None else parts & wanted
            if not keep:
                continue
            months = sorted(p for p in keep if p != "NULL")
            cond = F.col(PART).isin(months) if months else F.lit(False)
            if "NULL" in keep:
                cond = cond | F.col(PART).isNull()
            frames.append(self.spark.read.schema(with_part).option("basePath", folder)
                          .parquet(folder).where(cond))
        return frames

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.read_parts(name, schema, None).select(*schema.fieldNames())

    def parts(self, name: str) -> set:
        return {part for part, _ in self.entries(name)}

    # --- writing ----------------------------------------------------------------

    def data_dir(self, name: str, run_id: str) -> str:
        """A new folder for one attempt of a run: attempts never share or
        replace each other's files."""
        return f"{self.root}/{name}/data/{run_id}-{uuid.uuid4().hex[:8]}"

    def stage(self, name: str, df: DataFrame, run_id: str, partitioned: bool = False,
              sort_by: tuple = (), gather: bool = True,
              finish: Callable[[DataFrame], DataFrame] = lambda df: df) -> str:
        """Write a new data folder for this attempt of a run; returns its path.

        ``sort_by`` orders rows within each month's files, so Parquet min/max
        statistics can skip row groups on lookups by those columns.  Without ``gather``
        each task writes its rows where they are, a file for each month it has: a whole
        table is not shuffled once more just to have fewer files.  ``finish`` derives the
        written columns row by row, once narrower rows are gathered and sorted.
        """
        path = self.data_dir(name, run_id)
        self.made.add(path)
        seen = Observation(f"{name}-{run_id}")
        df = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        if partitioned:
            # Gathering clusters each month's rows into few tasks; AQE splits a
            # large month over several tasks and merges small ones, so file counts
            # stay proportional to data, not to months x tasks.  The writer
            # sorts by month anyway, so sorting by (month, key) costs no more.
            df = (df.hint("rebalance", PART) if gather else df).sortWithinPartitions(PART, *sort_by)
        df = finish(df)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        (writer.partitionBy(PART) if partitioned else writer).parquet(path)
        try:
            self.written[name] = int(seen.get["rows"])
        except Py4JJavaError:  # an empty write reports no metrics; its folder tells
            self.written[name] = self.spark.read.schema(df.schema).parquet(path).count()
        log.info("staged %s rows of %s for run %s", self.written[name], name, run_id)
        return path

    def staged_parts(self, path: str) -> list[tuple[str | None, str]]:
        """(month, folder) of each partition folder of a staged partitioned write."""
        month = T.StructType([T.StructField(PART, T.StringType())])
        rows = self.spark.read.schema(month).parquet(path).distinct().collect()
        return [(v, f"{path}/{PART}={_NULL if v is None else v}")
                for v in sorted((r[0] for r in rows), key=_key)]

    def publish_full(self, name: str, path: str, run_id: str, partitioned: bool = False) -> None:
        """Make a staged folder the whole table."""
        if partitioned:
            entries = [(_key(v), p) for v, p in self.staged_parts(path)]
        else:
            entries = [(ALL, path)]
        self._publish(name, entries, run_id)

    def publish_parts(self, name: str, path: str | None, replaced: set, run_id: str,
                      added: str | None = None) -> None:
        """Swap the folders of the ``replaced`` months (NULL included) for the
        staged ones; months staged but not listed are added, others untouched.
        The staged folder ``added`` adds rows to months and replaces none."""
        replaced_keys = {_key(m) for m in replaced}
        new = [(_key(v), p) for v, p in self.staged_parts(path)] if path else []
        replaced_keys |= {k for k, _ in new}
        more = [(_key(v), p) for v, p in self.staged_parts(added)] if added else []
        with self.transaction(run_id):
            kept = [(part, p) for part, p in self.entries(name) if part not in replaced_keys and p]
            self._publish(name, kept + new + more, run_id)

    def publish_append(self, name: str, path: str, run_id: str) -> None:
        """Add a staged partitioned folder's months to the table's current ones."""
        new = [(_key(v), p) for v, p in self.staged_parts(path)]
        with self.transaction(run_id):
            self._publish(name, [e for e in self.entries(name) if e[1]] + new, run_id)

    def read_parts(self, name: str, schema: T.StructType, months: set | None) -> DataFrame:
        """Rows of the given months only (None: of all), with their
        ``load_month`` column; only those months' folders are scanned."""
        frames = self._frames(name, schema, None if months is None else {_key(m) for m in months})
        if not frames:
            return self.spark.createDataFrame(
                [], T.StructType(schema.fields + [T.StructField(PART, T.StringType())]))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def adopt(self, name: str, source_path: str, run_id: str = "adopted") -> None:
        """Publish an existing Parquet folder or file as the table, without copying."""
        self._publish(name, [(ALL, source_path)], run_id)


def _time(moment: dt.datetime | None = None) -> str:
    return (moment or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).isoformat()


def _key(month: str | None) -> str:
    return "NULL" if month is None else month


def month_key(d) -> "F.Column":
    """The partition value of a date column: 'yyyy-MM', NULL for NULL."""
    col = F.col(d) if isinstance(d, str) else d
    return F.date_format(col, "yyyy-MM")


JOURNAL = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("step", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("turn", T.LongType()),
])


class Journal:
    """Steps completed by each run, so that a restarted run resumes.

    A run's steps are read once, when first asked for, and kept up to date
    as this instance marks new ones.  A step marked again counts as marked last.
    """

    def __init__(self, store: TableStore):
        self.spark, self.store = store.spark, store
        self.path = f"{store.root}/_journal"
        self._steps: dict[str, dict[str, str]] = {}
        self._turn = 0

    def _run_steps(self, run_id: str) -> dict[str, str]:
        if run_id not in self._steps:
            found = if_present(lambda: self.spark.read.schema(JOURNAL).parquet(self.path))
            rows = [] if found is None else found.where(F.col("run_id") == run_id).collect()
            self._turn = max([self._turn, *(r.turn for r in rows)])
            self._steps[run_id] = {r.step: (r.detail or "") for r in sorted(rows, key=lambda r: r.turn)}
        return self._steps[run_id]

    def done(self, run_id: str, step: str) -> str | None:
        """The detail recorded with a completed step, or None if not done."""
        return self._run_steps(run_id).get(step)

    def mark(self, run_id: str, step: str, detail: str = "") -> None:
        steps = self._run_steps(run_id)
        self._turn += 1
        self.spark.createDataFrame([(run_id, step, detail, self._turn)], JOURNAL).coalesce(1) \
            .write.mode("append").parquet(self.path)
        steps[step] = detail

    def unfinished(self) -> list[dict]:
        """What runs have staged whose changes the tables do not hold."""
        found = if_present(lambda: self.spark.read.schema(JOURNAL).parquet(self.path))
        if found is None:
            return []
        held = set(self.store.runs())
        return [json.loads(r.detail) for r in found.where("step = 'staged'").collect()
                if r.run_id not in held]
