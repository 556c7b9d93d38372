"""Helpers for building small corpus tables. All texts in these tests are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "pages": pa.schema({"page_id": "int64", "url": "string"}),
    "conversations": pa.schema(
        {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
    ),
    "rules": pa.schema({"host": "string", "path": "string", "verdict": "string"}),
}

# Names that operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "count key group size length start end rank score ids kept removed shard slot rule node root words fingerprint "
    "component_id offset sequence_id n part lists header odd.name"
).split()


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from values for its leading columns, leaving the rest null.

    Each of the ``CONFLICTING_COLUMNS`` is appended with its own name as its value.
    """
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )
    for column in CONFLICTING_COLUMNS:
        table = table.append_column(column, pa.repeat(column, table.num_rows))
    return table


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_table(data_dir: Path, name: str, rows: Iterable[Sequence]) -> str:
    """Write a table to ``data_dir`` as Parquet and return the directory path."""
    pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def to_sorted_tuples(
    rows: DataFrame | Iterable[Sequence], *columns: str
) -> list[tuple]:
    """Return rows, or the selected columns of a DataFrame, as tuples sorted with nulls last."""
    if isinstance(rows, DataFrame):
        rows = [
            row.values() for row in rows.select(*columns or "*").toArrow().to_pylist()
        ]
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def generate_random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )
