"""Key maps and lineage metadata stored alongside the warehouse tables.

The key map ``keys/posts`` records the version of ``posts`` it corresponds to. Jobs that modify
users or posts update the map. If a job fails before doing so, the next reader rebuilds it.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from forumweave.operators.keys import build_key_map
from forumweave.schema import LINEAGE_COLUMNS
from forumweave.storage.store import TableStore

# Metadata key identifying the generation of surrogate keys used by a table or key map.
KEY_GENERATION = "issue"
# Metadata key listing the data added after a table's initial load; each entry has an ``archive``.
LOAD_MANIFEST = "holdings"
# Each child table's (foreign key, parent table). Deletes cascade from parent to child.
OWNING_REFERENCE = {
    "badges": ("user_id", "users"),
    "post_links": ("post_id", "posts"),
    "post_history": ("post_id", "posts"),
    "comments": ("post_id", "posts"),
    "votes": ("post_id", "posts"),
}

_DESCRIBES = "describes"
_LOADED_VERSION = "loaded_version"


def has_keys(store: TableStore, name: str) -> bool:
    return name in store or f"keys/{name}" in store


def read_key_map(store: TableStore, name: str) -> DataFrame:
    """Read the users or posts key map, rebuilding a stale one if its table is in this store."""
    if name in store and store.notes(f"keys/{name}").get(_DESCRIBES) != store.version(
        name
    ):
        metadata = {
            KEY_GENERATION: store.notes(name).get(KEY_GENERATION),
            _DESCRIBES: store.version(name),
        }
        store.write(f"keys/{name}", build_key_map(store.read(name)), notes=metadata)
    return store.read(f"keys/{name}")


def store_key_map(
    store: TableStore, name: str, keys: DataFrame, generation: str | None = None
) -> DataFrame:
    """Write a key map whose keys are not yet in a stored table. Other table loads must use it."""
    return store.write(
        f"keys/{name}", keys, notes={KEY_GENERATION: generation, _DESCRIBES: None}
    )


def update_key_map(
    store: TableStore, name: str, added: DataFrame, removed: DataFrame | None = None
) -> None:
    """Apply the table's latest change to its key map, which must have been current before it."""
    added_keys = added.select(*LINEAGE_COLUMNS, "id")
    removed_keys = (added_keys.limit(0) if removed is None else removed).select(
        *LINEAGE_COLUMNS
    )
    store.patch(
        f"keys/{name}",
        lambda keys: keys.join(removed_keys, list(LINEAGE_COLUMNS), "left_semi"),
        lambda keys: keys.join(removed_keys, list(LINEAGE_COLUMNS), "left_anti").union(
            added_keys
        ),
        notes={_DESCRIBES: store.version(name)},
    )


def get_key_generation(store: TableStore, name: str) -> str | None:
    """Return the generation of the keys from ``read_key_map``, if a load assigned one."""
    return store.notes(name if name in store else f"keys/{name}").get(KEY_GENERATION)


def fresh_load_metadata(store: TableStore, name: str) -> dict[str, int]:
    """Return metadata marking the next write as a fresh load containing only data from the dump."""
    return {_LOADED_VERSION: store.version(name) + 1}


def is_modified_since_load(store: TableStore, name: str) -> bool:
    """Return whether the table has changes that a reload would discard."""
    return store.notes(name).get(_LOADED_VERSION, 0) != store.version(name)


def get_load_manifest(store: TableStore, name: str) -> dict[str, dict[str, Any]]:
    return store.notes(name).get(LOAD_MANIFEST, {})


def load_manifest_without_archive(
    store: TableStore, name: str, archive: int
) -> dict[str, dict[str, Any]]:
    """Return the load manifest with an archive removed.

    The archive's delivery entries are dropped. Its append entry remains as a tombstone with empty
    ``offsets``, because its rows with no parent user or post are still in the table.
    """
    tombstone = {"archive": None, "offsets": {}}
    return {
        key: tombstone if entry["archive"] == archive else entry
        for key, entry in get_load_manifest(store, name).items()
        if entry["archive"] != archive or "offsets" in entry
    }
