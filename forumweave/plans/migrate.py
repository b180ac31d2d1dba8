"""End-to-end migration: load, finalize, validate and report."""

from __future__ import annotations

import functools
import itertools
import logging
from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from forumweave.operators.frames import local_table, row_counts
from forumweave.parallel import map_parallel, run_parallel
from forumweave.plans.finalize import finalize_posts, build_linking_loader
from forumweave.plans.load import Loader
from forumweave.quality.integrity import (
    count_dangling,
    gapless_parents,
    require_unique_ids,
)
from forumweave.reports.tag_pairs import cooccurring_tag_stats
from forumweave.schema import POSTS, TABLES, USERS, Table, topological_generations
from forumweave.sources.archives import ArchiveFolders, _natural_sort_key
from forumweave.sources.lines import Dump
from forumweave.storage.scratch import scratch_scope
from forumweave.storage.sizes import is_small
from forumweave.storage.store import TableStore

logger = logging.getLogger(__name__)

LOADED = "loaded"
KEPT = "kept"
MISSING = "missing"
FAILED = "failed"

_COUNT_COLUMNS = ["lines_read", "rows_written", "rows_rejected", "dangling_refs"]
_REPORT_SCHEMA = (
    "table_name string, status string, action string, error string, "
    + ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
)


class Migration:
    """A single migration run. Tables already loaded from the same source files are skipped.

    A failed table does not block the others unless they depend on keys it could not generate. If
    changed files would overwrite rows appended or updated since the last load, nothing is written.

    Each large table is committed before the next one is parsed, so an interruption loses progress
    on at most one large table, and scratch space holds the records of only one at a time.
    """

    def __init__(
        self,
        dump: Dump,
        store: TableStore,
        *,
        tables: Mapping[str, Table] = TABLES,
        keep_unresolved: bool = True,
    ) -> None:
        self.spark = store.spark
        self.dump = dump
        self.store = store
        self.tables = tables
        self.keep_unresolved = keep_unresolved
        self._errors: dict[str, str] = {}
        self._without_keys: set[str] = set()

    def run(self) -> DataFrame:
        """Run the migration and return the stored ``migration_report``, with one row per table."""
        with scratch_scope(self.spark):
            attempted = self._load()
            self._attempt(self._finalize, self.tables.values())
            counts = self._check()
        rows = [
            self._report_row(table, table in attempted, counts)
            for table in self.tables.values()
        ]
        report = local_table(self.spark, rows, _REPORT_SCHEMA).coalesce(1)
        return self.store.write("migration_report", report)

    def _load(self) -> list[Table]:
        """Try to load every out-of-date table, and return the tables attempted."""
        dump = _CachedDump(self.dump)
        loader = build_linking_loader(
            dump, self.store, self.tables, keep_unresolved=self.keep_unresolved
        )
        pending = loader.due(self.tables.values())
        self._attempt(loader.prepare_keys, loader.other_parents(pending))
        self._attempt(lambda table: dump.lines(table.file_name), pending)
        self._without_keys = set(self._errors)
        for batch in _batch_tables(
            dump, [table for table in pending if table.name not in self._errors]
        ):
            with scratch_scope(self.spark):
                self._load_batch(loader, batch)
        return pending

    def _load_batch(self, loader: Loader, batch: list[Table]) -> None:
        for tables in loader.preparations(batch):
            self._attempt(loader.prepare, tables)
        self._without_keys.update(
            table.name for table in batch if table.name in self._errors
        )
        for table in batch:
            for parent in self._without_keys.intersection(table.parents):
                self._errors.setdefault(
                    table.name, f"the keys of {parent} could not be issued"
                )
        self._attempt(loader.assemble, batch)
        for generation in topological_generations(batch):
            self._attempt(loader.publish, generation)

    def _finalize(self, table: Table) -> None:
        """Remap any post references that an earlier standalone load left as source ids."""
        if table.name == POSTS.name:
            finalize_posts(self.store, keep_unresolved=self.keep_unresolved)

    def _attempt(
        self, step: Callable[[Table], object], tables: Iterable[Table]
    ) -> None:
        def try_step(table: Table) -> None:
            try:
                step(table)
            except Exception as error:
                logger.exception("could not load %s", table.name)
                self._errors[table.name] = f"{type(error).__name__}: {error}"

        map_parallel(
            self.spark, try_step, [t for t in tables if t.name not in self._errors]
        )

    def _check(self) -> dict[str, list[int]]:
        """Validate primary and foreign keys, and return report counts for each completed table."""
        tables = {
            name: self.store.read(name)
            for name in self.tables
            if name not in self._errors
        }
        if not tables:
            return {}
        (written_counts, dangling_counts), rejected_counts = run_parallel(
            self.spark,
            lambda: self._check_keys(tables),
            lambda: row_counts(
                {name: self.store.read(f"rejects/{name}") for name in tables}
            ),
        )
        totals = written_counts, rejected_counts, dangling_counts
        return {
            name: [
                self.store.notes(name)["lines_read"],
                *(total.get(name, 0) for total in totals),
            ]
            for name in tables
        }

    def _check_keys(
        self, tables: Mapping[str, DataFrame]
    ) -> tuple[dict[str, int], dict[str, int]]:
        """Count rows and dangling references. The latter are stored even if id validation fails."""
        written_counts: dict[str, int] = {}
        try:
            written_counts = require_unique_ids(tables)
        finally:
            dangling_counts = count_dangling(
                tables, self.store, gapless_parents(tables, written_counts)
            )
        return written_counts, dangling_counts

    def _report_row(
        self, table: Table, was_attempted: bool, counts: Mapping[str, list[int]]
    ) -> tuple:
        if table.name in self._errors:
            return (
                table.name,
                FAILED,
                FAILED,
                self._errors[table.name],
                *[0] * len(_COUNT_COLUMNS),
            )
        is_present = any(counts[table.name]) or self.dump.has(table.file_name)
        status = LOADED if is_present else MISSING
        action = LOADED if was_attempted else KEPT
        return (table.name, status, action, None, *counts[table.name])


class _CachedDump:
    """Dump wrapper that opens each file once, since multiline documents are read eagerly."""

    def __init__(self, dump: Dump) -> None:
        self.lines = functools.cache(dump.lines)
        self.has = dump.has
        self.versions = dump.versions
        self.fingerprint = dump.fingerprint


def _batch_tables(dump: Dump, tables: Iterable[Table]) -> Iterator[list[Table]]:
    """Yield batches in dependency order: consecutive small tables together, large ones alone."""
    ordered_tables = itertools.chain.from_iterable(topological_generations(tables))
    for are_small, group in itertools.groupby(
        ordered_tables, lambda t: is_small(dump.lines(t.file_name))
    ):
        if are_small:
            yield list(group)
        else:
            yield from ([table] for table in group)


def migrate(
    spark: SparkSession,
    archives: Mapping[int, str],
    output_dir: str | None = None,
    *,
    multiline: bool = False,
    keep_unresolved: bool = True,
) -> DataFrame:
    """Migrate archive folders, keyed by version, to a warehouse in ``output_dir``."""
    dump = ArchiveFolders(spark, archives, multiline=multiline)
    return Migration(
        dump, TableStore(spark, output_dir), keep_unresolved=keep_unresolved
    ).run()


def report_from_archives(
    spark: SparkSession, archives: Mapping[int, str], output_dir: str | None = None
) -> DataFrame:
    """Load only users and posts from archive folders, then write and return the tag-pair report."""
    store = TableStore(spark, output_dir)
    build_linking_loader(ArchiveFolders(spark, archives), store).load([USERS, POSTS])
    finalize_posts(store)
    report = cooccurring_tag_stats(store.read(POSTS.name), store.read(USERS.name))
    # The report is a top-N result written as a single file, so its row order is preserved.
    return store.write("tag_pair_report", report)


def migrate_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the dump in ``data_dir`` and return read, written and rejected counts per table."""
    with scratch_scope(spark):
        report = migrate(spark, _natural_sort_key(spark, data_dir), output_dir)
    return report.select("table_name", "status", *_COUNT_COLUMNS)


def dump_to_tag_pair_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the tag-pair report from the raw dump in ``data_dir`` in a single run."""
    with scratch_scope(spark):
        return report_from_archives(
            spark, _natural_sort_key(spark, data_dir), output_dir
        )
