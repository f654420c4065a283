"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ba be bo da de do ga go la le lo ma me mo na ne no ra re ro".split(),
    "ii": "kit kis tik tis sip sik fis fit pix wit wis zik zit hik his".split(),
    "cy": "ба ве го да же зи ко ла ми но пу ра си то фу".split(),
}
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "doc key salt salts result position block rank size weight count line a.b".split()
)

_TYPES = {"doc_id": pa.int64(), "page_id": pa.int64(), "is_bad": pa.bool_()}


def make_sentence(seed: object, num_words: int, language: str = "aa") -> str:
    """Generate one line of synthetic words ending in a full stop."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words) + "."


def make_paragraphs(seed: object, num_lines: int, language: str = "aa") -> str:
    """Generate ``num_lines`` lines of twelve words each."""
    return "\n".join(make_sentence((seed, i), 12, language) for i in range(num_lines))


def frame(
    spark: SparkSession, rows: Iterable[Sequence], column_names: str = "doc_id text"
) -> DataFrame:
    """Create a three-partition DataFrame. All columns except IDs and labels are strings."""
    schema = pa.schema(
        [(name, _TYPES.get(name, pa.string())) for name in column_names.split()]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in ``INTERNAL_COLUMN_NAMES``, with the name as its value."""
    return df.select("*", *[F.lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES])


def has_clashing_columns(row: dict) -> bool:
    """Return whether the columns added by ``with_clashing_columns`` are unchanged."""
    return all(row[name] == name for name in INTERNAL_COLUMN_NAMES)


def make_edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Build rows covering null, empty and very long texts, duplicate rows and IDs, and a null ID."""
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "12 + 34",
        "é 日本語 😀 \u00a0 İ",
        make_paragraphs("long", 3000),
    ]
    duplicate_row = (first_id + 20, make_paragraphs("twice", 3))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (first_id + 21, make_paragraphs("one version", 2)),
        (first_id + 21, make_paragraphs("another version", 2)),
        (None, make_paragraphs("no id", 2)),
    ]


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect ``df`` as a list of plain Python dicts."""
    return df.toArrow().to_pylist()
