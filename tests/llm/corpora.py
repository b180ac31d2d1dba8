"""Small synthetic corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forumweave.operators.frames import local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "12 34 ?!",
    "It's  two spaces   and\x85more　 \n  indented\r\nline \x1c \x00 end ",
    "ÉCOLE İstanbul ΟΔΟΣ é ́a straße café à 日本語のテキスト 🙂👩‍👩‍👧 ",
    "<|endoftext|> a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "#*$%&|<> " * 3,
]
# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = """
    score kept ids tokens position line key rank runs document row group node n_words n_tokens
    pre_token features label family start length count vector shard removed_runs
""".split()


def random_text(
    rng: random.Random, num_words: int, syllables: str = "ba do ki lu me no pa ri su te"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_corpus(
    spark: SparkSession, rows: Iterable[Sequence], extra_ddl: str = ""
) -> DataFrame:
    return local_table(
        spark, rows, f"doc_id bigint, text string{extra_ddl and ', '}{extra_ddl}"
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case and very long texts, a null id, a duplicate row and an id with two texts."""
    rng = random.Random(0)
    long_text = "\n".join(random_text(rng, 100) for _ in range(400))
    duplicate_row = (-5, random_text(rng, 60))
    id_edge_cases = [
        (None, random_text(rng, 60)),
        duplicate_row,
        duplicate_row,
        (-5, random_text(rng, 60)),
    ]
    return [
        *enumerate([*EDGE_CASE_TEXTS, long_text, "x" * 20_000], 1000),
        *id_edge_cases,
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in [*CLASHING_NAMES, "a.b c"]})


def sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
