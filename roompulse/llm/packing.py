"""Pack tokenized documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the algorithm only needs a length histogram of at most ``capacity``
entries. From that it plans which length patterns to use and how often. Spark ranks the pieces within each length
and joins them to the plan. The whole corpus is therefore packed globally, with no space wasted at partition
boundaries, and no piece is ever collected to the driver.
"""

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    struct,
    when,
)

from roompulse.llm.arrays import clean_text, get_offsets, slices
from roompulse.llm.bpe import BpeTokenizer
from roompulse.llm.frames import output_columns, temp_column_name, with_position
from roompulse.sources.folders import materialize_as_parquet

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_RUN_FIELDS = [
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "offset",
]


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer: BpeTokenizer,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian 32-bit integers). A null or empty text yields one piece containing only ``eos_id``. Each row is
    treated as a separate document, regardless of its id.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    tokenizer.encode_array(batch["text"][rows]),
                    capacity,
                    eos_id,
                )

    texts = documents.select(
        col("doc_id").cast("bigint"), clean_text("text").alias("text")
    )
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises ValueError.
    Extra columns pass through unless they share a name with an output column. Duplicate rows are all placed.
    Placement among pieces of equal length depends only on their ``doc_id`` and ``piece``.
    """
    pieces = materialize_as_parquet(pieces)
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}.")

    rank = temp_column_name("rank")
    run = temp_column_name("run")
    ranked = with_position(
        pieces, rank, "length", ["doc_id", "piece"], max(counts.values(), default=0)
    )
    # Each pattern nearly exhausts one length, so the plan has only a few rows per length regardless of corpus size.
    runs = pieces.sparkSession.createDataFrame(_runs(best_two_fit(counts, capacity)))
    first_rank, end_rank, first_sequence, per_sequence, offset = (
        col(run)[name] for name in _RUN_FIELDS[1:]
    )
    join_condition = (
        (col("length") == col(run)["length"])
        & (col(rank) >= first_rank)
        & (col(rank) < end_rank)
    )
    index_in_run = col(rank) - first_rank
    return (
        ranked.join(broadcast(runs.select(struct("*").alias(run))), join_condition)
        .withColumn(
            "sequence_id",
            first_sequence + call_function("div", index_in_run, per_sequence),
        )
        .withColumn("offset", offset + index_in_run % per_sequence * col("length"))
        .select(output_columns(pieces, "sequence_id", "offset"))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with its ``ids``, ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select("sequence_id", ids.alias("ids"), "parts.doc_id", "parts.offset")
        .withColumnsRenamed({"doc_id": "doc_ids", "offset": "offsets"})
    )


def best_two_fit(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (length pattern, number of sequences) pairs that together pack every piece in ``counts``.

    Each sequence is filled greedily, longest piece first. If it has several pieces and space left, its shortest is
    replaced by the two unpacked pieces that best fill the resulting gap, provided they improve the fit.
    """
    histogram = _LengthHistogram(counts)
    while histogram.lengths:
        selected, free_space = [], capacity
        while length := histogram.longest_within(free_space):
            histogram.add(length, -1)
            selected.append(length)
            free_space -= length
        greedy_selection = []
        if free_space and len(selected) > 1:
            histogram.add(selected[-1], 1)
            replacement = (
                histogram.best_pair(selected[-1] + 1, selected[-1] + free_space)
                or selected[-1:]
            )
            greedy_selection, selected = selected, selected[:-1] + replacement
            for length in replacement:
                histogram.add(length, -1)

        # The pattern repeats while enough pieces remain for both the greedy and the final selection.
        pattern = Counter(selected)
        repeats = min(
            histogram.counts[length] // n
            for length, n in (pattern | Counter(greedy_selection)).items()
        )
        for length, n in pattern.items():
            histogram.add(length, -n * repeats)
        yield pattern, repeats + 1


class _LengthHistogram:
    """Counts of unpacked pieces by length, plus an ascending list of the lengths with a non-zero count."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = +Counter(counts)
        self.lengths = sorted(self.counts)

    def add(self, length: int, delta: int) -> None:
        if delta and not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += delta
        if delta and not self.counts[length]:
            del self.lengths[bisect_right(self.lengths, length) - 1]

    def longest_within(self, max_length: int) -> int | None:
        index = bisect_right(self.lengths, max_length)
        return self.lengths[index - 1] if index else None

    def best_pair(self, min_total: int, max_total: int) -> list[int] | None:
        """Return the two piece lengths with the largest total in range, breaking ties by smallest difference."""
        best = None
        for shorter in reversed(
            self.lengths[: bisect_right(self.lengths, max_total // 2)]
        ):
            longer = self.longest_within(max_total - shorter)
            if shorter + longer >= min_total and (
                longer > shorter or self.counts[shorter] > 1
            ):
                best = [longer, shorter]
                min_total = shorter + longer + 1
                if min_total > max_total:
                    break
        return best


def _runs(plan: Iterator[tuple[Counter, int]]) -> pa.Table:
    """Convert the plan to runs, each mapping a rank range of equal-length pieces to consecutive sequences."""
    runs, next_rank, sequence_id = [], Counter(), 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, n in pattern.items():
            runs.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + n * n_sequences,
                    sequence_id,
                    n,
                    offset,
                )
            )
            next_rank[length] += n * n_sequences
            offset += n * length
        sequence_id += n_sequences
    return pa.table(
        list(np.array(runs, dtype=np.int64).reshape(-1, len(_RUN_FIELDS)).T),
        _RUN_FIELDS,
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    offsets = get_offsets(token_ids)
    flat_ids = np.insert(token_ids.flatten().to_numpy(), offsets[1:], eos_id).astype(
        "<u4"
    )
    doc_lengths = np.diff(offsets) + 1
    n_pieces = (doc_lengths - 1) // capacity + 1
    doc_index = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_index = (
        np.arange(len(doc_index)) - (np.cumsum(n_pieces) - n_pieces)[doc_index]
    )
    lengths = np.minimum(doc_lengths[doc_index] - piece_index * capacity, capacity)
    serialized_ids = pa.array(
        [part.tobytes() for part in np.split(flat_ids, np.cumsum(lengths)[:-1])],
        pa.binary(),
    )
    columns = [
        doc_ids.take(doc_index),
        piece_index.astype(np.int32),
        piece_index * capacity,
        lengths,
        serialized_ids,
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])
