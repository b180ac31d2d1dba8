"""Schemas of the eight warehouse tables: columns, constraints, foreign keys and indexes.

Loading, validation, repair and export are all driven by these definitions, so a new column or
foreign key only needs to be added here.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

INTEGER_TYPES = ("bigint", "int", "smallint")
TIMESTAMP = "timestamp_ntz"

LINEAGE_COLUMNS = ("archive_version", "original_id")

_SHORT_TEXT_LENGTH = 100


def camel_case(name: str) -> str:
    """Convert a table or column name to the dump's CamelCase, such as ``OwnerUserId``."""
    return "".join(
        "GUID" if word == "guid" else word.capitalize() for word in name.split("_")
    )


def snake_case(name: str) -> str:
    """Convert an XML attribute name to the warehouse's snake_case, such as ``revision_guid``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])|\W", "_", name).lower()


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote column names with backticks so they are not parsed as SQL keywords."""
    return [f"`{name}`" for name in names]


@dataclass(frozen=True)
class Field:
    """A column definition. ``data_type`` is a Spark type name, or ``uuid`` for a UUID string.

    ``spelling`` overrides the XML attribute name when it cannot be derived from the column name.
    """

    name: str
    data_type: str
    required: bool = False
    max_length: int | None = None
    references: str | None = None
    indexed: bool = False
    spelling: str | None = None

    @property
    def attribute(self) -> str:
        """The source XML attribute for this column."""
        return self.spelling or camel_case(self.name)

    @property
    def spark_type(self) -> str:
        return "string" if self.data_type == "uuid" else self.data_type


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. ``lookup`` lists the columns that queries usually filter on."""

    name: str
    lookup: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def file_name(self) -> str:
        """The name of this table's XML file in an archive."""
        return f"{camel_case(self.name)}.xml"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.spark_type}" for field in self.fields)

    @property
    def has_lineage(self) -> bool:
        """Whether rows store their archive version and source id, for resolving foreign keys."""
        return "original_id" in self.columns

    @property
    def is_wide(self) -> bool:
        """Whether the table has long text columns, which make its rows expensive to shuffle."""
        strings = (field for field in self.fields if field.data_type == "string")
        return any(
            field.max_length is None or field.max_length > _SHORT_TEXT_LENGTH
            for field in strings
        )

    @property
    def dump_fields(self) -> list[Field]:
        """The fields stored as XML attributes in the dump, where ``id`` is the source id."""
        return [field for field in self.fields if field.name not in LINEAGE_COLUMNS]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.references]

    @property
    def required_keys(self) -> list[Field]:
        """The non-nullable foreign keys."""
        return [field for field in self.foreign_keys if field.required]

    @property
    def parents(self) -> list[str]:
        """The other tables that must be loaded before this one."""
        return sorted({field.references for field in self.foreign_keys} - {self.name})


_ID = Field("id", "bigint", required=True)
_ORIGINAL_ID = Field("original_id", "bigint", required=True)
_ARCHIVE_VERSION = Field("archive_version", "smallint", required=True)

USERS = Table(
    "users",
    lookup=("reputation",),
    fields=(
        _ID,
        _ORIGINAL_ID,
        _ARCHIVE_VERSION,
        Field("reputation", "int", required=True, indexed=True),
        Field("creation_date", TIMESTAMP, required=True, indexed=True),
        Field("display_name", "string", max_length=40),
        Field("last_access_date", TIMESTAMP, required=True, indexed=True),
        Field("website_url", "string", max_length=200),
        Field("location", "string", max_length=100),
        Field("about_me", "string"),
        Field("views", "int", required=True, indexed=True),
        Field("up_votes", "int", required=True, indexed=True),
        Field("down_votes", "int", required=True, indexed=True),
        Field("account_id", "bigint"),
    ),
)

BADGES = Table(
    "badges",
    lookup=("user_id",),
    fields=(
        _ID,
        Field("user_id", "bigint", required=True, references="users", indexed=True),
        Field("name", "string", required=True, max_length=50, indexed=True),
        Field("date", TIMESTAMP, required=True, indexed=True),
        Field("class", "smallint", required=True, indexed=True),
        Field("tag_based", "boolean", required=True, indexed=True),
    ),
)

POSTS = Table(
    "posts",
    lookup=("post_type_id", "creation_date"),
    fields=(
        _ID,
        _ORIGINAL_ID,
        _ARCHIVE_VERSION,
        Field("post_type_id", "smallint", required=True, indexed=True),
        Field("creation_date", TIMESTAMP, required=True, indexed=True),
        Field("score", "int", required=True, indexed=True),
        Field("view_count", "int"),
        Field("body", "string"),
        Field("owner_user_id", "bigint", references="users"),
        Field("last_activity_date", TIMESTAMP),
        Field("title", "string", max_length=250),
        Field("tags", "string", max_length=250),
        Field("answer_count", "int"),
        Field("comment_count", "int"),
        Field("content_license", "string"),
        Field("parent_id", "bigint", references="posts"),
        Field("last_editor_user_id", "bigint", references="users"),
        Field("last_edit_date", TIMESTAMP),
        Field("accepted_answer_id", "bigint", references="posts"),
        Field("closed_date", TIMESTAMP),
        Field("last_editor_display_name", "string", max_length=40),
        Field("community_owned_date", TIMESTAMP),
        Field("favorite_count", "int"),
        Field("owner_display_name", "string", max_length=40),
    ),
)

TAGS = Table(
    "tags",
    lookup=("count",),
    fields=(
        _ID,
        Field("tag_name", "string", max_length=35),
        Field("count", "int", required=True, indexed=True),
        Field("is_required", "boolean"),
        Field("excerpt_post_id", "bigint", references="posts"),
        Field("wiki_post_id", "bigint", references="posts"),
        Field("is_moderator_only", "boolean"),
    ),
)

POST_LINKS = Table(
    "post_links",
    lookup=("post_id",),
    fields=(
        _ID,
        Field("creation_date", TIMESTAMP, required=True, indexed=True),
        Field("post_id", "bigint", required=True, references="posts", indexed=True),
        Field("related_post_id", "bigint", references="posts", indexed=True),
        Field("link_type_id", "smallint", required=True, indexed=True),
    ),
)

POST_HISTORY = Table(
    "post_history",
    lookup=("post_id",),
    fields=(
        _ID,
        Field("post_history_type_id", "smallint", required=True, indexed=True),
        Field("post_id", "bigint", references="posts", indexed=True),
        Field("revision_guid", "uuid", required=True, indexed=True),
        Field("creation_date", TIMESTAMP, required=True, indexed=True),
        Field("user_id", "bigint", references="users"),
        Field("text", "string"),
        Field("content_license", "string"),
        Field("comment", "string", max_length=400),
        Field("user_display_name", "string", max_length=40),
    ),
)

COMMENTS = Table(
    "comments",
    lookup=("post_id",),
    fields=(
        _ID,
        Field("post_id", "bigint", required=True, references="posts", indexed=True),
        Field("score", "int", required=True, indexed=True),
        Field("text", "string", required=True, max_length=600, indexed=True),
        Field("creation_date", TIMESTAMP, required=True, indexed=True),
        Field("user_id", "bigint", references="users"),
        Field("user_display_name", "string", max_length=30),
    ),
)

VOTES = Table(
    "votes",
    lookup=("post_id",),
    fields=(
        _ID,
        Field("post_id", "bigint", references="posts", indexed=True),
        Field("vote_type_id", "smallint", required=True, indexed=True),
        Field("creation_date", TIMESTAMP),
        Field("user_id", "bigint", references="users"),
        Field("bounty_amount", "int"),
    ),
)

# In load order: every table comes after the tables it references.
TABLES = {
    table.name: table
    for table in (USERS, BADGES, POSTS, TAGS, POST_LINKS, POST_HISTORY, COMMENTS, VOTES)
}

# Tables referenced by foreign keys.
PARENT_TABLES = tuple(name for name, table in TABLES.items() if table.has_lineage)

# Non-warehouse inputs: raw dump lines, two schema catalogs and a change feed.
INPUT_SCHEMAS = {
    "dump_lines": "line_id bigint, archive_version smallint, file_name string, line_text string",
    "field_specs": (
        "entry_id bigint, table_name string, field_name string, data_type string, "
        "is_indexed boolean, primary_key boolean, foreign_key string"
    ),
    "field_types": (
        "entry_id bigint, table_name string, field_name string, data_type string, "
        "is_nullable boolean"
    ),
    "post_changes": (
        "change_id bigint, archive_version smallint, original_id bigint, "
        "changed_at timestamp_ntz, received_at timestamp_ntz, is_deleted boolean, "
        "post_type_id smallint, creation_date timestamp_ntz, score int, view_count int, "
        "owner_original_id bigint, title string, tags string"
    ),
}


def get_schema_ddl(name: str) -> str:
    """Return the DDL schema string for a warehouse table or other input."""
    return TABLES[name].ddl if name in TABLES else INPUT_SCHEMAS[name]


def topological_generations(tables: Iterable[Table]) -> Iterator[list[Table]]:
    """Yield groups of tables in dependency order, each table in a later group than its parents."""
    pending = list(tables)
    while pending:
        pending_names = {table.name for table in pending}
        ready = [table for table in pending if pending_names.isdisjoint(table.parents)]
        yield ready
        pending = [table for table in pending if table not in ready]
