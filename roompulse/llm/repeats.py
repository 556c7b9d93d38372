"""Find and remove long byte strings that occur more than once in a corpus (exact substring deduplication).

No global suffix array is built. Texts are split into overlapping segments (see ``suffixes``) such that all
occurrences of a string fall in segments with the same seed, which Spark uses as the shuffle key:

1. Filter out seeds that occur once and so cannot be in a repeat. This prunes most of the corpus without shuffling text.
2. Deduplicate identical segments into one weighted row, so a passage with a billion copies is searched once.
3. Build an enhanced suffix array over each seed's segments in a single task and scan it for maximal repeats.
4. Split skewed seeds, which have too many distinct segments for one task (e.g. at the edge of a common passage).
   Each segment is compared with a pivot segment. The shared part is a repeat; the remaining parts (at most two) are
   re-keyed by where they diverge, until no seed is skewed. ``find_repeat_groups`` also needs the repeats nested in the
   shared part, so it instead searches these segments recursively as a separate corpus, with longer seeds.

Repeats measured in words, regardless of byte length, require a second search with whole-word windows.

Texts are compared as UTF-8 bytes, null is treated as empty, and matches never span rows. Every row is a document
regardless of its id, so duplicate rows match each other. Segments are identified by 128-bit hashes (``stretch_id``).
The smaller side of each join is materialized, which lets Spark split the skewed partition of a hot seed or segment.
"""

from collections.abc import Callable, Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    lower,
    lpad,
    max_by,
    min_by,
    octet_length,
    pmod,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_digest, xxh3_128_digest

from roompulse.llm.arrays import slices
from roompulse.llm.frames import output_columns, temp_column_name
from roompulse.llm.suffixes import (
    Segment,
    TextSegmenter,
    aligned_bytes,
    aligned_pairs,
    maximal_repeats,
    maximal_word_repeats,
    select_pivot,
    split_by_pivot,
)
from roompulse.operators.grouped import GroupedBatch, map_groups
from roompulse.operators.skew import find_skewed_groups
from roompulse.sources.folders import Scratch, materialize_as_parquet

MIN_REPEAT_BYTES = 400
MIN_REPEAT_WORDS = 51
SEGMENTS_PER_SEED = 256

_PIVOT_CANDIDATES = 32
_SEGMENT_SCHEMA = "text_id binary, weight bigint, start int, length int, anchor int, seed bigint, stretch_id binary"
_OCCURRENCE_SCHEMA = "group_id binary, n_occurrences bigint, start int, length int"
_PART_SCHEMA = pa.schema(
    {
        "text_id": "binary",
        "start": "int32",
        "length": "int32",
        "pivot_id": "binary",
        "pivot_start": "int32",
    }
    | {
        "stretch_id": "binary",
        "seed": "int64",
        "anchor": "int32",
        "weight": "int64",
        "data": "binary",
    }
)


def find_repeat_groups(
    documents: DataFrame,
    min_length: int = MIN_REPEAT_BYTES,
    stretches_per_seed: int = SEGMENTS_PER_SEED,
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat of at least ``min_length`` bytes.

    Columns are ``group_id``, ``n_occurrences``, ``length``, ``doc_id`` and ``start`` (0-based byte offset). If a long
    substring of a repeat has additional copies, it forms its own group, and the rest is reported as groups overlapping it.
    """
    with Scratch(documents.sparkSession) as scratch:
        occurrences = scratch.table(
            _find_occurrences(documents, min_length, stretches_per_seed, True, scratch)
        )
        # A repeat longer than a segment is found as overlapping fragments whose positions differ by a constant offset.
        origins = scratch.table(
            occurrences.groupBy("group_id").agg(F.min("start").alias("origin"))
        )
        position = ["text_id", col("start") - col("origin")]
        layout_hash = struct(
            *(
                F.sum(xxhash64(lit(n), *position).cast("decimal(38)")).alias(f"h{n}")
                for n in (1, 2)
            )
        )
        fragments = (
            occurrences.join(origins, "group_id")
            .groupBy("group_id", "origin", "length")
            .agg(layout_hash.alias("layout"))
        )
        merged = _merge_spans(
            fragments.withColumnRenamed("origin", "start"),
            "layout",
            min_by("group_id", "start"),
        )
        lengths = scratch.table(
            merged.select(col("first").alias("group_id"), expr("end - start AS length"))
        )
        repeats = materialize_as_parquet(
            occurrences.drop("length").join(lengths, "group_id").distinct()
        )
    with_doc_ids = documents.select("doc_id", _text_id().alias("text_id")).join(
        repeats, "text_id"
    )
    return with_doc_ids.select(
        lower(F.hex("group_id")).alias("group_id"),
        "n_occurrences",
        "length",
        "doc_id",
        "start",
    )


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_REPEAT_BYTES,
    whole_characters: bool = False,
    names: tuple[str, str] = ("removed", "kept"),
    stretches_per_seed: int = SEGMENTS_PER_SEED,
    min_words: int | None = None,
    listed_as: str | None = None,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a substring of ``min_length`` bytes that also occurs elsewhere.

    All occurrences are removed, including overlapping ones, and matching uses the original input. Every row is returned
    with ``removed``, the sorted ``start`` and ``end`` of each merged removed span, and ``kept``, the remaining bytes.
    ``names`` renames these two columns; existing columns with those names are replaced. A span boundary can split a
    character. With ``whole_characters``, the rest of that character is also dropped, so ``kept`` is valid UTF-8.

    With ``min_words``, shorter passages are also removed if they have at least that many words and occur elsewhere as
    whole words with identical whitespace between them. Words are delimited by ASCII whitespace. If ``listed_as`` is also
    set, only ``min_length`` controls removal, and an extra column of that name lists the merged spans covered by repeats
    of ``min_words`` words, in the same format as ``removed``, whether or not they are removed.
    """
    if min_words is not None and min_words < 2:
        raise ValueError("A passage must be at least two words long.")
    if listed_as is not None and min_words is None:
        raise ValueError("Passages can be listed only with min_words.")
    join_key = temp_column_name("text_id")
    spans_col = temp_column_name("spans")
    word_spans_col = temp_column_name("listed")
    with Scratch(documents.sparkSession) as scratch:
        byte_repeats = _find_occurrences(
            documents, min_length, stretches_per_seed, False, scratch
        )
        word_repeats = (
            None
            if min_words is None
            else _find_word_occurrences(
                documents, min_words, stretches_per_seed, scratch
            )
        )
        if listed_as is None:
            spans = _collect_spans_per_text(
                (
                    byte_repeats
                    if word_repeats is None
                    else byte_repeats.unionByName(word_repeats)
                ),
                spans_col,
            )
        else:
            spans = _collect_spans_per_text(byte_repeats, spans_col).join(
                _collect_spans_per_text(word_repeats, word_spans_col), "text_id", "full"
            )
        spans_by_text = materialize_as_parquet(
            spans.withColumnRenamed("text_id", join_key)
        )

    def remove_spans_batched(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            for rows in slices(texts):
                pairs = zip(texts[rows].to_pylist(), span_lists[rows].to_pylist())
                yield pa.array(
                    [
                        _remove_spans(text, text_spans, whole_characters)
                        for text, text_spans in pairs
                    ],
                    pa.binary(),
                )

    extra_columns = (
        {} if listed_as is None else {listed_as: coalesce(word_spans_col, array())}
    )
    return (
        documents.withColumn(join_key, _text_id())
        .join(spans_by_text, join_key, "left")
        .withColumn(names[0], coalesce(spans_col, array()))
        .withColumn(
            names[1], arrow_udf(remove_spans_batched, "binary")(_text_bytes(), names[0])
        )
        .withColumns(extra_columns)
        .select(output_columns(documents, *names, *extra_columns))
    )


def _text_bytes() -> Column:
    return coalesce(col("text").cast("binary"), lit(b""))


def _text_id() -> Column:
    """Return a 128-bit hash of ``doc_id`` and ``text``. Including the id spreads duplicate texts across partitions."""
    hashes = [
        lpad(F.hex(xxhash64(lit(salt), "doc_id", "text")), 16, "0") for salt in (1, 2)
    ]
    return unhex(concat(*hashes))


def _find_occurrences(
    documents: DataFrame,
    min_length: int,
    max_segments: int,
    nested: bool,
    scratch: Scratch,
) -> DataFrame:
    """Return the ``text_id``, ``start`` and ``length`` of repeats; if ``nested``, every occurrence with its group."""
    if min_length < 1:
        raise ValueError("A repeat must be at least one byte long.")
    cut_text = TextSegmenter.cut if nested else TextSegmenter.cut_thinly
    find = partial(maximal_repeats, nested=nested)
    return _search_repeats(
        documents,
        min_length,
        cut_text,
        find,
        aligned_bytes,
        max_segments,
        nested,
        scratch,
    )


def _find_word_occurrences(
    documents: DataFrame, min_words: int, max_segments: int, scratch: Scratch
) -> DataFrame:
    """Return the ``text_id``, ``start`` and ``length`` (in bytes) of repeats of at least ``min_words`` whole words."""
    cut_text = TextSegmenter.cut_at_words
    return _search_repeats(
        documents,
        min_words - 1,
        cut_text,
        maximal_word_repeats,
        aligned_pairs,
        max_segments,
        False,
        scratch,
    )


def _search_repeats(
    documents: DataFrame,
    window: int,
    cut_text: Callable,
    find: Callable,
    align: Callable,
    max_segments: int,
    nested: bool,
    scratch: Scratch,
) -> DataFrame:
    """Segment each text with ``cut_text``, then search each seed's segments for repeats with ``find``."""
    columns = ["text_id", "start", "length"] + ["group_id", "n_occurrences"] * nested

    def search(texts: DataFrame, reach: int) -> DataFrame:
        segments = scratch.table(
            texts.mapInArrow(
                partial(_segment_texts, window, reach, cut_text), _SEGMENT_SCHEMA
            )
        )
        repeated_seeds = scratch.table(
            segments.groupBy("seed")
            .agg(F.sum("weight").alias("n"))
            .where("n > 1")
            .select("seed")
        )
        candidates = scratch.table(segments.join(repeated_seeds, "seed"))
        distinct = scratch.table(_deduplicate_segments(candidates, texts))
        occurrences = (
            find_all_occurrences(distinct, reach)
            if nested
            else _find_covering_occurrences(
                distinct, window, find, align, max_segments, scratch
            )
        )
        return _map_occurrences_to_texts(
            scratch.table(occurrences.select(columns)), candidates
        )

    def find_all_occurrences(segments: DataFrame, reach: int) -> DataFrame:
        seed_counts = segments.groupBy("seed").agg(count("*").alias("n"))
        skewed_seeds = (
            find_skewed_groups(seed_counts, max_segments) if reach > 1 else None
        )
        unskewed = (
            segments
            if skewed_seeds is None
            else segments.join(skewed_seeds, "seed", "left_anti")
        )
        occurrences = map_groups(
            unskewed,
            ["seed"],
            [],
            partial(_scan_seed_groups, window, find),
            ["text_id"],
            _OCCURRENCE_SCHEMA,
        )
        if skewed_seeds is None:
            return occurrences
        return occurrences.unionByName(
            search(
                segments.join(skewed_seeds, "seed", "left_semi"), max(reach // 16, 1)
            )
        )

    eligible_documents = documents.where(octet_length("text") >= window)
    corpus = eligible_documents.select(
        _text_id().alias("text_id"), _text_bytes().alias("data"), expr("1L AS weight")
    )
    return search(corpus, max(window * 16 // 25, 1))


def _find_covering_occurrences(
    segments: DataFrame,
    window: int,
    find: Callable,
    align: Callable,
    max_segments: int,
    scratch: Scratch,
) -> DataFrame:
    """Return spans covering all repeats in distinct segments, splitting seeds until none exceeds ``max_segments``.

    This terminates because each split resolves its pivot and extends the substring shared by each branch's segments.
    """
    unskewed, splits = [], []
    while (
        skewed_seeds := find_skewed_groups(
            _count_segments_per_seed(segments), max_segments
        )
    ) is not None:
        unskewed.append(segments.join(skewed_seeds, "seed", "left_anti"))
        with_pivots = segments.join(
            scratch.table(_select_pivots(segments, skewed_seeds, align)), "seed"
        )
        parts = with_pivots.mapInArrow(
            partial(_split_segments, window, align), from_arrow_schema(_PART_SCHEMA)
        )
        splits.append(scratch.table(parts))
        branches = splits[-1].where("seed IS NOT NULL")
        grouped = branches.groupBy(
            col("stretch_id").alias("text_id"), "seed", "anchor", "data"
        )
        segments = scratch.table(grouped.agg(F.sum("weight").alias("weight")))

    by_depth = [
        df.withColumn("depth", lit(depth))
        for depth, df in enumerate([*unskewed, segments])
    ]
    scan = partial(_scan_seed_groups, window, find)
    occurrences = map_groups(
        reduce(DataFrame.unionByName, by_depth),
        ["seed"],
        [],
        scan,
        ["text_id", "depth"],
        _OCCURRENCE_SCHEMA,
    )
    if not splits:
        return occurrences
    occurrences = scratch.table(
        occurrences.select("text_id", "start", "length", "depth")
    )
    spans = occurrences.where(col("depth") == len(splits)).drop("depth")
    for depth, parts in reversed(list(enumerate(splits))):
        shared = parts.where("seed IS NULL")
        shared_spans = shared.select("text_id", "start", "length").union(
            shared.select("pivot_id", "pivot_start", "length")
        )
        skewed_spans = _merge_spans_per_segment(
            _map_occurrences_to_texts(scratch.table(spans), parts).unionByName(
                shared_spans
            )
        )
        spans = (
            occurrences.where(col("depth") == depth)
            .drop("depth")
            .unionByName(skewed_spans)
        )
    return spans


def _count_segments_per_seed(segments: DataFrame) -> DataFrame:
    """Return each seed's distinct segment count (``n``) and the id hash of its highest-weight segment (``heaviest``)."""
    heaviest = max_by(xxhash64("text_id"), "weight")
    return segments.groupBy("seed").agg(
        count("*").alias("n"), heaviest.alias("heaviest")
    )


def _select_pivots(
    segments: DataFrame, skewed_seeds: DataFrame, align: Callable
) -> DataFrame:
    """Select each skewed seed's pivot: the most representative of its highest-weight segment and a hash-based sample.

    Any pivot yields the same repeats, but a representative one needs fewer splits.
    """
    is_sampled = pmod(xxhash64("seed", "text_id"), col("n")) < _PIVOT_CANDIDATES
    candidates = segments.join(skewed_seeds, "seed").where(
        is_sampled | (xxhash64("text_id") == col("heaviest"))
    )

    def select_batch_pivots(seeds: GroupedBatch):
        data, anchors = seeds["data"], seeds["anchor"]
        rows = [
            start
            + select_pivot(
                list(map(align, data[start:end], anchors[start:end].tolist()))
            )
            for start, end in seeds.bounds()
        ]
        return rows, {
            "pivot_id": seeds["text_id"][rows],
            "pivot": data[rows],
            "pivot_anchor": anchors[rows],
        }

    return map_groups(
        candidates,
        ["seed"],
        [],
        select_batch_pivots,
        ["seed"],
        "pivot_id binary, pivot binary, pivot_anchor int",
    )


def _map_occurrences_to_texts(occurrences: DataFrame, segments: DataFrame) -> DataFrame:
    """Map occurrences in deduplicated segments back to offsets in all of their source texts."""
    segment_offsets = occurrences.withColumnsRenamed(
        {"text_id": "stretch_id", "start": "offset"}
    )
    joined = segments.select("text_id", "start", "stretch_id").join(
        segment_offsets, "stretch_id"
    )
    return joined.withColumn("start", col("start") + col("offset")).select(
        occurrences.columns
    )


def _merge_spans_per_segment(spans: DataFrame) -> DataFrame:
    """Merge each segment's spans into one. They all contain the segment's seed, so their union is contiguous."""
    end = F.max(col("start") + col("length"))
    return spans.groupBy("text_id").agg(
        F.min("start").alias("start"), (end - F.min("start")).alias("length")
    )


def _deduplicate_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct segment as its own text, summing the weights and reading the bytes from one copy."""
    distinct = segments.groupBy("stretch_id", "seed", "anchor", "length").agg(
        F.sum("weight").alias("weight"),
        F.min(struct("text_id", "start")).alias("source"),
    )
    slice_spec = struct(
        col("stretch_id").alias("text_id"),
        "seed",
        "anchor",
        "weight",
        "source.start",
        "length",
    )
    specs_by_text = distinct.groupBy("source.text_id").agg(
        collect_list(slice_spec).alias("wanted")
    )
    sources = (
        texts.select("text_id", "data")
        .dropDuplicates(["text_id"])
        .join(specs_by_text, "text_id")
    )
    return sources.mapInArrow(
        _slice_segments,
        "text_id binary, seed bigint, anchor int, weight bigint, data binary",
    )


def _merge_spans(
    spans: DataFrame, key: str, first_agg: Column | None = None
) -> DataFrame:
    """Merge overlapping or adjacent spans per key. Return ``start``, ``end`` and, if given, ``first_agg`` as ``first``."""
    window_spec = Window.partitionBy(key).orderBy("start", "length")
    end = col("start") + col("length")
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
        )
        .withColumn("run", F.max("opens").over(window_spec))
        .groupBy(key, "run")
        .agg(
            F.max(end).alias("end"),
            *([] if first_agg is None else [first_agg.alias("first")]),
        )
        .withColumnRenamed("run", "start")
    )


def _collect_spans_per_text(occurrences: DataFrame, output_col: str) -> DataFrame:
    """Return one row per ``text_id`` in ``occurrences``, with its merged spans as a sorted array in ``output_col``."""
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return (
        _merge_spans(occurrences, "text_id")
        .groupBy("text_id")
        .agg(sorted_spans.alias(output_col))
    )


def _segment_texts(
    window: int, reach: int, cut_text: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segmenter = TextSegmenter(window, reach)
    for batch in batches:
        for rows in slices(batch["data"]):
            segments, digests = [], []
            for text in batch["data"][rows].to_pylist():
                starts, ends, anchors, seeds = cut_text(segmenter, text)
                segments.append(
                    (
                        np.full(len(starts), len(segments)),
                        starts,
                        ends - starts,
                        anchors - starts,
                        seeds,
                    )
                )
                digests += [
                    xxh3_128_digest(text[start:end])
                    for start, end in zip(starts.data, ends.data)
                ]
            text_indices, *spans, seeds = map(np.concatenate, zip(*segments))
            source_columns = (
                batch.select(["text_id", "weight"])[rows].take(text_indices).columns
            )
            columns = [
                *source_columns,
                *(values.astype(np.int32) for values in spans),
                seeds,
                pa.array(digests, pa.binary()),
            ]
            yield pa.record_batch(
                columns,
                names=[field.split()[0] for field in _SEGMENT_SCHEMA.split(", ")],
            )


def _slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch["data"]):
            texts, specs_by_text = (
                batch["data"][rows].to_pylist(),
                batch["wanted"][rows],
            )
            specs = pa.RecordBatch.from_struct_array(specs_by_text.flatten())
            text_indices = np.repeat(
                np.arange(len(texts)), specs_by_text.value_lengths().to_numpy()
            )
            spans = zip(
                text_indices.tolist(),
                specs["start"].to_numpy().tolist(),
                specs["length"].to_numpy().tolist(),
            )
            data = pa.array(
                [
                    texts[index][start : start + length]
                    for index, start, length in spans
                ],
                pa.binary(),
            )
            yield specs.drop_columns(["start", "length"]).append_column("data", data)


def _split_segments(
    window: int, align: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment part: shared parts with their offset in the pivot, diverging parts as new segments."""
    for batch in batches:
        for rows in slices(batch["data"]):
            parts, align_pivot = [], cache(align)
            for row in batch[rows].to_pylist():
                segment = align(row["data"], row["anchor"])
                pivot = align_pivot(row["pivot"], row["pivot_anchor"])
                for start, end, branch in split_by_pivot(segment, pivot, window):
                    part = {
                        "text_id": row["text_id"],
                        "start": start,
                        "length": end - start,
                        "weight": row["weight"],
                    }
                    anchor = row["anchor"] - start
                    data = row["data"][start:end]
                    if branch is not None:
                        seed = int.from_bytes(
                            xxh3_64_digest(b"%d %b" % (row["seed"], branch)),
                            signed=True,
                        )
                        parts.append(
                            dict(
                                part,
                                stretch_id=xxh3_128_digest(data),
                                seed=seed,
                                anchor=anchor,
                                data=data,
                            )
                        )
                    elif row["text_id"] != row["pivot_id"] or row["weight"] > 1:
                        parts.append(
                            dict(
                                part,
                                pivot_id=row["pivot_id"],
                                pivot_start=row["pivot_anchor"] - anchor,
                            )
                        )
            yield pa.RecordBatch.from_pylist(parts, _PART_SCHEMA)


def _scan_seed_groups(window: int, find: Callable, seeds: GroupedBatch):
    segments = list(
        map(Segment, seeds["data"], seeds["anchor"].tolist(), seeds["weight"].tolist())
    )
    rows = []
    occurrences = {"group_id": [], "n_occurrences": [], "start": [], "length": []}
    for group_start, group_end in seeds.bounds():
        for repeat in find(segments[group_start:group_end], window):
            rows += [group_start + segment_index for segment_index, _ in repeat.places]
            occurrences["start"] += [start for _, start in repeat.places]
            occurrences["group_id"] += [xxh3_128_digest(repeat.data)] * len(
                repeat.places
            )
            occurrences["n_occurrences"] += [repeat.n_occurrences] * len(repeat.places)
            occurrences["length"] += [len(repeat.data)] * len(repeat.places)
    return rows, occurrences


def _remove_spans(text: bytes, spans: list[dict], whole_characters: bool) -> bytes:
    boundaries = [
        0,
        *(offset for span in spans for offset in (span["start"], span["end"])),
        len(text),
    ]
    parts = [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
    if whole_characters and spans:
        parts = [part.decode(errors="ignore").encode() for part in parts]
    return b"".join(parts)
