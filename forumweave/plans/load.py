"""Load the tables of a dump into a warehouse directory.

Loading a table such as ``posts`` writes the table itself, its quarantine table ``rejects/posts``
(partitioned by reason) and, for users and posts, the key map ``keys/posts``. Each is recorded with
a fingerprint of its source files. Up-to-date outputs are skipped, so reruns are idempotent and an
interrupted run resumes where it stopped.

Existing surrogate keys are reused: they are regenerated only when their own table is loaded. A
load never overwrites rows that another job has inserted or updated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from forumweave import schema
from forumweave.operators.frames import compact_for_write, union_all
from forumweave.parallel import map_parallel, run_parallel
from forumweave.plans import keying
from forumweave.plans.records import (
    KNOWN_MISSING_ANSWERS,
    build_typed_records,
    clear_missing_accepted_answers,
)
from forumweave.schema import PARENT_TABLES, POSTS, TABLES, Table
from forumweave.sources.lines import Dump, LineTable, compute_fingerprint
from forumweave.storage import warehouse
from forumweave.storage.scratch import materialize, scratch_scope
from forumweave.storage.store import TableStore

# Metadata flag for a posts table whose references to other posts are still source ids.
PENDING_FINALIZATION = "awaits_finalizing"


class ReloadRefused(Exception):
    """Raised when a load would drop rows or break references that did not come from its dump."""


class Loader:
    """Loads out-of-date tables in three steps: ``prepare``, ``assemble`` and ``publish``.

    ``tables`` holds the table definitions. If ``link_posts`` is given, references between posts are
    remapped during the load; otherwise they are left for finalization.
    """

    def __init__(
        self,
        dump: Dump,
        store: TableStore,
        missing_answers: Sequence[int] = KNOWN_MISSING_ANSWERS,
        *,
        tables: Mapping[str, Table] = TABLES,
        link_posts: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.dump = dump
        self.store = store
        self.missing_answers = list(missing_answers)
        self.tables = tables
        self.link_posts = link_posts
        self._issues: dict[str, str | None] = {}
        self._keys: dict[str, DataFrame] = {}
        self._staged: dict[str, tuple[DataFrame, int]] = {}
        self._assembled: dict[str, DataFrame] = {}

    def due(self, tables: Iterable[Table]) -> list[Table]:
        """Return the tables that are out of date. If this raises, nothing has been written."""
        requested = {table.name: table for table in tables}
        stored_generations = {
            name: warehouse.get_key_generation(self.store, name)
            for name in PARENT_TABLES
        }
        for name in PARENT_TABLES:
            reuse_keys = name not in requested and warehouse.has_keys(self.store, name)
            self._issues[name] = (
                stored_generations[name]
                if reuse_keys
                else self._issue(self.tables[name])
            )
        source_fingerprints = {
            name: self.store.notes(name).get("source") for name in requested
        }
        pending = [
            table
            for name, table in requested.items()
            if source_fingerprints[name] != self._source(table)
        ]

        rekeyed = {
            name
            for name in requested
            if stored_generations.get(name) != self._issues.get(name)
        }
        affected = {t.name for t in TABLES.values() if rekeyed.intersection(t.parents)}
        affected.update(table.name for table in pending)
        if modified := sorted(
            name
            for name in affected
            if warehouse.is_modified_since_load(self.store, name)
        ):
            raise ReloadRefused(
                f"a load would undo what other jobs wrote to {', '.join(modified)} in "
                f"{self.store.root}; refresh the archive instead, or load into a new folder"
            )
        return pending

    def preparations(self, pending: Sequence[Table]) -> list[list[Table]]:
        """Split the pending tables into ``prepare`` phases; posts that require a user go second."""
        deferred = [table for table in pending if _mandatory_parents(table)]
        return [[table for table in pending if table not in deferred], deferred]

    def prepare(self, table: Table, *, with_values: bool = True) -> None:
        """Parse a table's files and assign surrogate keys, storing them only if ``with_values``."""
        staged, lines_read = keying.stage(
            self._records(table), table, with_values=with_values
        )
        if _mandatory_parents(table):
            staged = keying.reject_orphans(staged, table, self._keys)
        self._staged[table.name] = staged, lines_read
        if table.has_lineage:
            # A stored key map would have the same keys, but line ids from a different read.
            key_map = keying.assign_surrogate_keys(staged)
            self._keys[table.name] = (
                self._store(table, key_map) if with_values else materialize(key_map)
            )

    def prepare_keys(self, table: Table) -> None:
        """Read or create the key map of a table that is referenced but not being loaded."""
        if warehouse.has_keys(self.store, table.name):
            self._keys[table.name] = warehouse.read_key_map(self.store, table.name)
        else:
            key_inputs = self._records(table).select(
                *keying.LOAD_ORDER, "original_id", "reason"
            )
            self._keys[table.name] = self._store(
                table, keying.assign_surrogate_keys(materialize(key_inputs))
            )

    def other_parents(self, pending: Sequence[Table]) -> list[Table]:
        """Return the parent tables that are not pending themselves and so need ``prepare_keys``."""
        names = {name for table in pending for name in table.parents} - {
            table.name for table in pending
        }
        return [self.tables.get(name, TABLES[name]) for name in sorted(names)]

    def quarantine(
        self, table: Table, resolved_parents: DataFrame | None = None
    ) -> DataFrame:
        """Write the rejected lines of a prepared table, reusing ``resolved_parents`` if given."""
        staged = self._staged[table.name][0]
        rejects = keying.find_rejected_lines(
            staged, table, self._keys, parents=resolved_parents
        )
        name = f"rejects/{table.name}"
        return self.store.write(
            name, compact_for_write(rejects), partition_by=["reason"]
        )

    def assemble(self, table: Table) -> None:
        """Quarantine a prepared table's rejects and build its output plan. Needs only key maps."""
        link_posts = self.link_posts if table.name == POSTS.name else None
        staged = self._staged[table.name][0]
        resolved_parents = keying.resolve_parents(staged, table, self._keys)
        self._assembled[table.name], _ = run_parallel(
            self.store.spark,
            lambda: keying.build_keyed_rows(
                staged, table, self._keys, link_posts, parents=resolved_parents
            ),
            lambda: self.quarantine(table, resolved_parents),
        )

    def publish(self, table: Table) -> None:
        """Write an assembled table. Its metadata is written last and marks the load as complete."""
        metadata = {
            "source": self._source(table),
            "lines_read": self._staged.pop(table.name)[1],
            PENDING_FINALIZATION: table.name == POSTS.name and not self.link_posts,
            warehouse.KEY_GENERATION: self._issues.get(table.name),
            **warehouse.fresh_load_metadata(self.store, table.name),
        }
        self.store.write(table.name, self._assembled.pop(table.name), notes=metadata)

    def load(self, tables: Iterable[Table]) -> None:
        """Bring the tables up to date, parents first, and stop at the first failure."""
        spark = self.store.spark
        pending = self.due(tables)
        independent, deferred = self.preparations(pending)
        with scratch_scope(spark):
            map_parallel(
                spark,
                lambda table: (
                    self.prepare(table)
                    if table in pending
                    else self.prepare_keys(table)
                ),
                [*self.other_parents(pending), *independent],
            )
            map_parallel(spark, self.prepare, deferred)
            map_parallel(spark, self.assemble, pending)
            for generation in schema.topological_generations(pending):
                map_parallel(spark, self.publish, generation)

    def _records(self, table: Table) -> DataFrame:
        records = build_typed_records(self.dump.lines(table.file_name), table)
        return clear_missing_accepted_answers(records, table, self.missing_answers)

    def _store(self, table: Table, key_map: DataFrame) -> DataFrame:
        return warehouse.store_key_map(
            self.store, table.name, key_map, self._issue(table)
        )

    def _issue(self, table: Table) -> str:
        """Return a fingerprint of the inputs that determine surrogate key assignment."""
        file_names = [
            TABLES[name].file_name for name in (table.name, *_mandatory_parents(table))
        ]
        return compute_fingerprint(
            [*map(self.dump.fingerprint, file_names), table.fields]
        )

    def _source(self, table: Table) -> str:
        """Return a fingerprint of the inputs that determine the table's content."""
        parent_key_generations = [self._issues[name] for name in table.parents]
        return compute_fingerprint(
            [self._issue(table), parent_key_generations, self.missing_answers]
        )


def _mandatory_parents(table: Table) -> list[str]:
    """For a table with lineage, return the other tables its records must match to get a key."""
    names = {field.references for field in table.required_keys} - {table.name}
    return sorted(names) if table.has_lineage else []


def load_table(
    spark: SparkSession, data_dir: str, table: Table, output_dir: str | None = None
) -> DataFrame:
    """Load one table from the dump in ``data_dir``, along with the key maps it needs."""
    store = TableStore(spark, output_dir)
    Loader(LineTable(spark, data_dir), store).load([table])
    return store.read(table.name)


def load_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all users with new surrogate keys. Accounts are not deduplicated across archives."""
    return load_table(spark, data_dir, schema.USERS, output_dir)


def load_badges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load badges, rejecting those awarded to an unknown user."""
    return load_table(spark, data_dir, schema.BADGES, output_dir)


def load_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load posts, remapping owners and editors. Post references are left for finalization."""
    return load_table(spark, data_dir, schema.POSTS, output_dir)


def load_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load tags, remapping their excerpt and wiki posts. Tag names are not deduplicated."""
    return load_table(spark, data_dir, schema.TAGS, output_dir)


def load_post_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load post links, rejecting those with an unknown source post. Unknown targets are allowed."""
    return load_table(spark, data_dir, schema.POST_LINKS, output_dir)


def load_post_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load revisions with full text and lowercase UUIDs, including those of unknown posts."""
    return load_table(spark, data_dir, schema.POST_HISTORY, output_dir)


def load_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load comments, rejecting those on an unknown post. Unknown users are allowed."""
    return load_table(spark, data_dir, schema.COMMENTS, output_dir)


def load_votes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load votes. Votes on deleted posts are kept with a null ``post_id``."""
    return load_table(spark, data_dir, schema.VOTES, output_dir)


def load_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return every line that a migration would reject, without building tables."""
    loader = Loader(LineTable(spark, data_dir), TableStore(spark, output_dir))
    with scratch_scope(spark):
        map_parallel(
            spark,
            lambda table: loader.prepare(table, with_values=False),
            TABLES.values(),
        )
        return union_all(map_parallel(spark, loader.quarantine, TABLES.values()))
