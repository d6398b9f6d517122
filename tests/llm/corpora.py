"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from mailtide.operators.shapes import literal_table
from mailtide.storage.scratch import materialize

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "variant",
        "_salt",
        "_carried_0",
        "cut",
        "leader",
        "common",
        "measures",
        "position",
        "address",
        "number",
    ),
    "odd.name",
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéfgh", k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents with null and duplicate IDs, null, empty and blank texts, duplicate rows and a very long text."""
    return [
        (9_000, None),
        (9_001, ""),
        (9_002, " \n\t\x0b\x0c\r "),
        (9_003, "Two still-one 😀words"),
        (9_004, generate_text(900, 60)),
        (9_004, generate_text(900, 60)),
        (9_004, generate_text(901, 60)),
        (None, generate_text(901, 60)),
        (None, None),
        (-5, generate_text(902, 70)),
        (9_005, generate_text(903, 70_000)),
    ]


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def order_of(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add the `CONFLICTING_COLUMNS`, a map column, and stale columns named after an operator's outputs."""
    extra_columns = [
        lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)
    ]
    return df.select("*", *extra_columns, create_map(lit(1), lit(2)).alias("tags"))


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    row = result.select(*[f"`{name}`" for name in CONFLICTING_COLUMNS], "tags").first()
    assert tuple(row) == (*CONFLICTING_COLUMNS, {1: 2})


def documents(
    spark: SparkSession, rows: Iterable[Document], num_partitions: int = 3
) -> DataFrame:
    return materialize(
        literal_table(spark, list(rows), "doc_id long, text string").repartition(
            num_partitions
        )
    )


def load_sample_documents(data_dir) -> list[Document]:
    table = pq.read_table(data_dir / "documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
