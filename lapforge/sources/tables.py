"""Partitioned Parquet tables in the Spark catalog, with atomic writes that are safe to retry.

Every write goes to a new folder, which is then registered in the catalog as the partition ``(run_number,
run_input)``, so an interrupted job exposes no partial data. ``run_input`` identifies what the run consumed,
such as the third run of the raw table or the seventh batch of a stream. Data and progress are committed
together, so a restarted job can resume from the last committed offset.

Files are never overwritten or deleted. Each table supports only one writer at a time.
"""

import re
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit

from lapforge.folders import list_completed_writes, make_folder, write_marked
from lapforge.operators.increments import filter_to_incoming_races
from lapforge.operators.joins import (
    join_lookup,
    excluding,
    matching,
    materialize_lookup,
    with_key_hash,
)
from lapforge.operators.lineage import run_with_metrics
from lapforge.schemas import RACE_KEY, ColumnTypes, to_struct_type
from lapforge.sources.sql_text import format_column_definitions, quote_literal

SEED_RUN = 0
# A stream compacts its table's latest runs once this many of them each cover a similar number of batches.
MERGE_FAN_IN = 8
# The laps of this many typical races fill about one Parquet page.
RACES_PER_BLOCK = 16

_RUN_FOLDER = re.compile(r"run-(?P<number>\d+)-(?P<input>.+)-at-(?P<started>\d+)")
_DROP_FOLDER = re.compile(r"dropped-at-(?P<started>\d+)")


@dataclass(frozen=True)
class TableSpec:
    """A table's name and schema. With an ``upsert_key``, later rows replace those with the same key."""

    layer: str | None
    name: str
    description: str = field(compare=False)
    layout: ColumnTypes = field(compare=False)
    upsert_key: tuple[str, ...] = ()


class Progress(NamedTuple):
    """A source and its consumed offset: another table's run number or a stream's batch ID."""

    source: str
    offset: int

    @classmethod
    def parse(cls, label: str) -> "Progress":
        """Parse a :attr:`label` into its source and offset."""
        source, _, offset = label.rpartition("-")
        return cls(source, int(offset))

    @property
    def label(self) -> str:
        """The value of the partition column ``run_input``."""
        return f"{self.source}-{self.offset}"


class WriteResult(NamedTuple):
    """The run number and row count of a committed write."""

    run_number: int
    row_count: int


_UNTRACKED_PROGRESS = Progress("load", 0)
# A snapshot supersedes all earlier runs from its offset onward.
_SNAPSHOT_PROGRESS = Progress("snapshot", 0)
_RUN_COLUMNS = {"run_number": "int", "run_input": "string"}


class Table:
    """A table that supports appends or full overwrites.

    ``seed`` provides the initial rows, as run 0. They are read in place unless that run is rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        schema: str,
        schema_folder: str,
        seed: DataFrame | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.name = f"{schema}.`{spec.name}`"
        self._schema = schema
        self._schema_folder = schema_folder
        self._folder = f"{schema_folder}/{spec.name}"
        self._seed = seed
        self._stored_name = self.name
        self._stored_layout = spec.layout
        self._registered = False
        self._registering = threading.RLock()
        self._remembered_runs: dict[int, Progress] | None = None

    def exists(self) -> bool:
        """Return whether the table is seeded or stored, even if it is empty."""
        return self._seed is not None or self._is_stored()

    def runs(self) -> dict[int, Progress]:
        """Return the progress of each committed run, keyed by run number."""
        if self._remembered_runs is not None:
            return dict(self._remembered_runs)
        if not self._is_stored():
            return {}
        runs = {}
        for (partition,) in self.spark.sql(
            f"SHOW PARTITIONS {self._stored_name}"
        ).collect():
            number, label = (part.partition("=")[2] for part in partition.split("/"))
            runs[int(number)] = Progress.parse(label)
        return runs

    def claim(self) -> None:
        """Create the table if needed and start caching its run metadata. The caller must be the only writer."""
        self._remembered_runs = None
        self.create()
        self._remembered_runs = self.runs()

    def last_run(self) -> int:
        """Return the latest run number, or 0 if there are no runs."""
        return max(self.runs(), default=SEED_RUN)

    def consumed(self, source: str) -> int:
        """Return the highest committed offset of ``source``, or -1 if there is none."""
        return max(
            (run.offset for run in self.runs().values() if run.source == source),
            default=-1,
        )

    def read(
        self,
        first_run: int = SEED_RUN,
        last_run: int | None = None,
        numbered: bool = False,
    ) -> DataFrame:
        """Read a range of runs, by default all committed so far. Later appends are not visible in the result."""
        last_run = self.last_run() if last_run is None else last_run
        if first_run > SEED_RUN or self._seed is None or SEED_RUN in self.runs():
            rows = self._stored_rows(first_run, last_run)
        else:
            rows = self._seed.withColumn("run_number", lit(SEED_RUN))
            if last_run > SEED_RUN:
                rows = rows.unionByName(self._stored_rows(first_run, last_run))
        return rows if numbered else rows.drop("run_number")

    def read_written(self) -> DataFrame:
        """Read the rows as each run wrote them, including their ``run_number``."""
        return self.read(numbered=True)

    def read_or_empty(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table is missing. Other read errors propagate."""
        return self.read() if self.exists() else self.no_rows()

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.spark.range(0).select().to(to_struct_type(self.spec.layout))

    def append(self, rows: DataFrame, progress: Progress | None = None) -> WriteResult:
        """Append the rows as a new run, matching columns by name. Create the table if it is missing."""
        return self._write(rows, self.last_run() + 1, progress or _UNTRACKED_PROGRESS)

    def replace(self, rows: DataFrame) -> WriteResult:
        """Overwrite a table that is only ever fully refreshed. Readers see the old rows until the write commits."""
        return self._write(rows, 1, _SNAPSHOT_PROGRESS, replaces=bool(self.runs()))

    def rewrite(
        self, number: int, transform: Callable[[DataFrame], DataFrame]
    ) -> WriteResult:
        """Rewrite one run by applying ``transform``. Consumers that already processed the run won't reprocess it."""
        progress = self.runs().get(number)
        rows = transform(self.read_written().where(col("run_number") == number))
        return self._write(
            rows, number, progress or _UNTRACKED_PROGRESS, replaces=progress is not None
        )

    def create(self) -> None:
        """Create the table and its schema if they don't exist."""
        if not self._is_stored():
            make_folder(self.spark, self._folder)
            self._register()

    def drop(self) -> None:
        """Drop the table from the catalog. Its files remain, with a marker that prevents their recovery."""
        if self._is_stored():
            self.spark.sql(f"DROP TABLE {self._stored_name}")
            self._registered, self._remembered_runs = False, None
            write_marked(self.no_rows(), f"{self._folder}/dropped-at-{time.time_ns()}")

    def _stored_rows(self, first_run: int, last_run: int) -> DataFrame:
        return self._partitions(first_run, last_run).drop("run_input")

    def _partitions(self, first_run: int, last_run: int) -> DataFrame:
        self._require_stored()
        return self.spark.table(self._stored_name).where(
            col("run_number").between(first_run, last_run)
        )

    def _write(
        self, rows: DataFrame, number: int, progress: Progress, replaces: bool = False
    ) -> WriteResult:
        missing_columns = self._stored_layout.keys() - {
            name.lower() for name in rows.columns
        }
        if missing_columns:
            raise ValueError(
                f"The rows for {self.name} lack the columns {', '.join(sorted(missing_columns))}."
            )
        # If the table is missing from the catalog, it must be recovered before the new folder is written.
        is_stored = self._is_stored()
        folder = f"{self._folder}/run-{number}-{progress.label}-at-{time.time_ns()}"
        aligned = rows.to(to_struct_type(self._stored_layout))
        # Disable dictionary encoding for high-cardinality time columns; Parquet would build and then discard it.
        options = {
            f"parquet.enable.dictionary#{name}": False
            for name in aligned.columns
            if name.endswith("_sec")
        }
        _, metrics = run_with_metrics(
            partial(write_marked, folder=folder, **options), aligned, rows=count("*")
        )

        if not is_stored:
            self._register()
        alter_clause = (
            f"{_partition_clause(number, progress)} SET"
            if replaces
            else f"ADD {_partition_clause(number, progress)}"
        )
        self.spark.sql(
            f"ALTER TABLE {self._stored_name} {alter_clause} LOCATION {quote_literal(folder)}"
        )
        if self._remembered_runs is not None:
            self._remembered_runs[number] = progress
        return WriteResult(number, metrics["rows"])

    def _require_stored(self) -> None:
        if not self._is_stored():
            raise LookupError(
                f"{self.name} doesn't exist yet; run the job that writes it first."
            )

    def _is_stored(self) -> bool:
        # Concurrent steps must not see the table before its partitions are recovered.
        with self._registering:
            if not self._registered:
                self._registered = self.spark.catalog.tableExists(self._stored_name)
            if not self._registered:
                self._recover()
            return self._registered

    def _recover(self) -> None:
        """Register each run's last completed attempt. Without a metastore, the catalog is lost between sessions."""
        folder_names = list_completed_writes(self.spark, self._folder)
        matches = filter(
            None,
            (
                _RUN_FOLDER.fullmatch(name) or _DROP_FOLDER.fullmatch(name)
                for name in folder_names
            ),
        )
        runs, folders = {}, {}
        for match in sorted(matches, key=lambda match: int(match["started"])):
            if match.re is _DROP_FOLDER:
                runs.clear()
            else:
                number = int(match["number"])
                runs[number], folders[number] = Progress.parse(
                    match["input"]
                ), quote_literal(f"{self._folder}/{match.string}")
        if runs:
            retained_runs = sorted(runs.keys() - self._needless(runs))
            self._register(
                *(
                    f"{_partition_clause(number, runs[number])} LOCATION {folders[number]}"
                    for number in retained_runs
                )
            )

    def _needless(self, runs: dict[int, Progress]) -> set[int]:
        """Return the obsolete runs that can be dropped from the catalog."""
        return set()

    def _register(self, *partitions: str) -> None:
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._schema} LOCATION {quote_literal(self._schema_folder)}"
        )
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self._stored_name} ({format_column_definitions(self._stored_layout | _RUN_COLUMNS)})
            USING parquet PARTITIONED BY (run_number, run_input)
            LOCATION {quote_literal(self._folder)} COMMENT {quote_literal(self.spec.description)}
        """)
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {self._stored_name} ADD IF NOT EXISTS {' '.join(partitions)}"
            )
        self._registered = True


class UpsertTable(Table):
    """A merge-on-read table in which a run's rows for a key replace all earlier rows with that key.

    An upsert appends only the changed keys to ``<name>_versions``, and the view ``<name>`` filters out
    superseded rows. Write cost therefore scales with the size of the change. :meth:`compact` keeps reads cheap.
    """

    def __init__(
        self, spark: SparkSession, spec: TableSpec, schema: str, schema_folder: str
    ):
        super().__init__(spark, spec, schema, schema_folder)
        self._stored_name = f"{schema}.`{spec.name}_versions`"
        self._stored_layout = spec.layout | {"is_cleared": "boolean"}

    def upsert(
        self,
        rows: DataFrame,
        progress: Progress | None = None,
        clear: DataFrame | None = None,
    ) -> WriteResult:
        """Replace the rows of every key in ``rows``. Keys in ``clear`` get tombstones that delete their old rows."""
        versions = rows.withColumn("is_cleared", lit(False))
        if clear is not None:
            versions = versions.unionByName(
                clear.withColumn("is_cleared", lit(True)), allowMissingColumns=True
            )
        return self.append(versions, progress)

    def read_races_of(self, arrived: DataFrame) -> DataFrame:
        """Read the current rows of the races in ``arrived``, pruning other races before resolving versions."""
        last_run = self.last_run()
        first_run = self._base_run(last_run)
        versions = filter_to_incoming_races(
            self._partitions(first_run, last_run), arrived
        )
        return self._current(versions, first_run, last_run).select(*self.spec.layout)

    def read_written(self) -> DataFrame:
        """Read all versions of all keys, including their ``run_number``."""
        return self._partitions(SEED_RUN, self.last_run())

    def compact(self, first_run: int = SEED_RUN) -> WriteResult:
        """Compact the runs from ``first_run`` onward, by default all, into a snapshot that supersedes them."""
        runs = self.runs()
        last_run = max(runs, default=SEED_RUN)
        if first_run <= min(_get_active_runs(runs), default=SEED_RUN):
            result = self.upsert(self.clustered(self.read()), _SNAPSHOT_PROGRESS)
            self._create_view(result.run_number)
        else:
            latest = self._current(
                self._partitions(first_run, last_run),
                first_run,
                last_run,
                with_cleared=True,
            )
            result = self.append(
                self.clustered(latest), _SNAPSHOT_PROGRESS._replace(offset=first_run)
            )
        # Retain the newly superseded runs until the next compaction, for in-flight readers.
        self._forget(runs, self._needless(runs))
        return result

    def compact_newest(self) -> None:
        """Apply tiered compaction once enough of the latest runs have a similar span, cascading to higher tiers.

        After n writes there are O(log n) runs, and each row has been rewritten O(log n) times.
        """
        run_boundaries = [SEED_RUN, *_get_active_runs(self.runs())]
        spans = [end - start for start, end in pairwise(run_boundaries)]
        while len(spans) >= MERGE_FAN_IN and spans[-MERGE_FAN_IN] < 2 * spans[-1]:
            spans[-MERGE_FAN_IN:] = [sum(spans[-MERGE_FAN_IN:])]
        if len(spans) < len(run_boundaries) - 1:
            self.compact(first_run=run_boundaries[len(spans) - 1] + 1)

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Cluster and sort the rows by race so that race filters can skip unrelated Parquet pages.

        Adaptive execution splits blocks skewed by a large race. Tables with no race key are only rebalanced for file size.
        """
        if not set(RACE_KEY) <= self.spec.layout.keys():
            return rows.hint("rebalance")
        blocks = rows.withColumn(
            "race_block", floor(col("round_number") / RACES_PER_BLOCK)
        )
        return (
            blocks.hint("rebalance", "year", "race_block")
            .sortWithinPartitions(*RACE_KEY)
            .drop("race_block")
        )

    def changed_keys(self, first_run: int, last_run: int) -> DataFrame:
        """Return the keys written in a run range, possibly with duplicates. Skip snapshots unless runs are missing."""
        changes = self._partitions(first_run, last_run)
        if self.runs().keys() >= set(range(max(first_run, 1), last_run + 1)):
            changes = changes.where(
                ~col("run_input").startswith(f"{_SNAPSHOT_PROGRESS.source}-")
            )
        return changes.select(*self.spec.upsert_key)

    def _stored_rows(self, first_run: int, last_run: int) -> DataFrame:
        first_run = max(first_run, self._base_run(last_run))
        return self._current(self._partitions(first_run, last_run), first_run, last_run)

    def _current(
        self,
        versions: DataFrame,
        first_run: int,
        last_run: int,
        with_cleared: bool = False,
    ) -> DataFrame:
        if last_run > first_run:
            versions = _get_latest_versions(versions, self.spec.upsert_key)
        if with_cleared:
            return versions
        return versions.where(~col("is_cleared")).select(
            *self.spec.layout, "run_number"
        )

    def _needless(self, runs: dict[int, Progress]) -> set[int]:
        """Return the runs superseded by compaction, except each source's last run, which records its offset."""
        last_run_by_source = {
            run.source: number for number, run in sorted(runs.items())
        }
        return runs.keys() - {*_get_active_runs(runs), *last_run_by_source.values()}

    def _forget(self, runs: dict[int, Progress], run_numbers: set[int]) -> None:
        if run_numbers:
            partitions = ", ".join(
                _partition_clause(number, runs[number]) for number in run_numbers
            )
            self.spark.sql(
                f"ALTER TABLE {self._stored_name} DROP IF EXISTS {partitions}"
            )
            for number in run_numbers & (self._remembered_runs or {}).keys():
                del self._remembered_runs[number]

    def _base_run(self, last_run: int) -> int:
        """Return the run number of the latest full snapshot up to ``last_run``, or 1 if there is none."""
        compactions = (
            number
            for number, run in self.runs().items()
            if run == _SNAPSHOT_PROGRESS and number <= last_run
        )
        return max(compactions, default=1)

    def _register(self, *partitions: str) -> None:
        super()._register(*partitions)
        self._create_view(self._base_run(self.last_run()) if partitions else 1)

    def _create_view(self, first_run: int) -> None:
        key = ", ".join(self.spec.upsert_key)
        join_condition = " AND ".join(
            f"version.{name} <=> newest.{name}" for name in self.spec.upsert_key
        )
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {self.name} AS
            SELECT {", ".join(self.spec.layout)}, run_number FROM {self._stored_name} AS version
            LEFT ANTI JOIN (
                SELECT {key}, max(run_number) AS newest_run FROM {self._stored_name}
                WHERE run_number > {first_run} GROUP BY {key}
            ) AS newest ON {join_condition} AND run_number < newest_run
            WHERE run_number >= {first_run} AND NOT is_cleared
        """)


def _get_latest_versions(versions: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Return the rows of each key's latest run. A first pass limits the join to keys written by multiple runs."""
    run = col("run_number")
    hashed = with_key_hash(versions, key)
    rewrite_flags = hashed.groupBy("key_hash").agg(
        (F.min(run) < F.max(run)).alias("is_rewritten")
    )
    rewritten_keys = materialize_lookup(
        rewrite_flags.where("is_rewritten").select("key_hash")
    )
    if not rewritten_keys.size:
        return versions
    candidates = matching(hashed, rewritten_keys.rows)
    latest_runs = candidates.groupBy(*key).agg(F.max(run).alias("newest_run"))
    latest_versions = (
        join_lookup(candidates, latest_runs, key)
        .where(run == col("newest_run"))
        .drop("newest_run")
    )
    return (
        excluding(hashed, rewritten_keys.rows)
        .unionByName(latest_versions)
        .drop("key_hash")
    )


def _get_active_runs(runs: dict[int, Progress]) -> list[int]:
    """Return the run numbers not superseded by a later snapshot, in ascending order."""
    active_runs, covered_from = [], float("inf")
    for number, run in sorted(runs.items(), reverse=True):
        if number < covered_from:
            active_runs.append(number)
            covered_from = (
                run.offset if run.source == _SNAPSHOT_PROGRESS.source else number
            )
    return active_runs[::-1]


def _partition_clause(number: int, progress: Progress) -> str:
    return f"PARTITION (run_number = {number}, run_input = {quote_literal(progress.label)})"
