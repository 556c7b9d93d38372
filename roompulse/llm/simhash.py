"""Detect near-duplicate documents with SimHash fingerprints (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints within Hamming distance d match on at least one of any d + 1 disjoint blocks of bits. Distinct fingerprints
are therefore bucketed by the value of each block and compared only within a bucket. Skewed buckets are split
recursively in the same way, using the bits on which their members still differ. No pair within the distance is
missed, and each bucket emits at most one edge per member rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from roompulse.llm.arrays import make_batched_udf, clean_text, flatten_bytes
from roompulse.llm.frames import output_columns, connected_components, temp_column_name
from roompulse.llm.words import split_words
from roompulse.operators.components import label_components
from roompulse.operators.grouped import GroupedBatch, map_groups
from roompulse.operators.skew import find_skewed_groups
from roompulse.sources.folders import Scratch, materialize_as_parquet

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DISTANCE = 3
BUCKET_LIMIT = 256

_BUCKET_KEY = ["mask", "value"]


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (its connected component's minimum id).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. A text shorter than a shingle is
    treated as one shingle. A null text, or one with no words, has fingerprint 0 and is matched like any other. Duplicate
    rows are all returned. ``component_id`` ignores null ids, and is null only if every id in the component is null.
    """
    components = _assign_components(
        documents, shingle_words, max_distance, bucket_limit
    )
    return components.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the minimum id from each ``find_near_duplicates`` component, preserving all columns."""
    join_key = temp_column_name("key")
    components = _assign_components(
        documents, shingle_words, max_distance, BUCKET_LIMIT
    )
    # A single flat key lets dropDuplicates and the join share one shuffle of the texts.
    canonical_keys = components.filter(_dedup_sort_key() == col("first")).select(
        concat_ws(":", "doc_id", "text_hash").alias(join_key)
    )
    keyed = documents.withColumn(join_key, concat_ws(":", "doc_id", xxhash64("text")))
    return (
        keyed.dropDuplicates([join_key])
        .join(canonical_keys, join_key, "left_semi")
        .select(output_columns(documents))
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's 64-bit SimHash. Each bit is set if it is set in the XXH64 of more than half of the shingles."""
    return make_batched_udf(partial(_compute_fingerprints, shingle_words), "bigint")(
        clean_text(text)
    )


def find_fingerprint_roots(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its connected component's minimum, ``root``. Roots themselves are omitted."""
    if not 0 <= max_distance < 16:
        raise ValueError("The distance must be from 0 to 15 bits.")
    with Scratch(fingerprints.sparkSession) as scratch:
        distinct = fingerprints.select("fingerprint").distinct()
        buckets = reduce(
            DataFrame.unionByName,
            _build_candidate_buckets(distinct, max_distance, bucket_limit, scratch),
        )
        kernel = partial(_verify_candidate_pairs, max_distance)
        edges = map_groups(
            buckets,
            _BUCKET_KEY,
            ["fingerprint"],
            kernel,
            [],
            "node bigint, other bigint",
        )
        return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``fingerprint`` and its component's minimum sort key, ``first``."""
    hashes = [
        xxhash64("text").alias("text_hash"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    ]
    fingerprints = materialize_as_parquet(documents.select("doc_id", *hashes))
    with_roots = fingerprints.join(
        find_fingerprint_roots(fingerprints, max_distance, bucket_limit),
        "fingerprint",
        "left",
    )
    with_roots = materialize_as_parquet(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    return with_roots.join(
        materialize_as_parquet(
            with_roots.groupBy("root").agg(F.min(_dedup_sort_key()).alias("first"))
        ),
        "root",
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, text_indices = split_words(pc.ascii_lower(texts))
    data, offsets = flatten_bytes(pc.binary_join_element_wise(words, " ", ""))
    n_words = np.bincount(text_indices, minlength=len(texts))
    positions = np.arange(len(words))
    text_ends = np.cumsum(n_words)[text_indices]
    starts = positions[
        (positions + shingle_words <= text_ends)
        | (positions == text_ends - n_words[text_indices])
    ]
    ends = np.minimum(starts + shingle_words, text_ends[starts])
    shingles = map(
        data.tobytes().__getitem__,
        map(slice, offsets[starts].data, (offsets[ends] - 1).data),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts)
    ).view(np.int64)

    non_empty, boundaries, n_shingles = np.unique(
        text_indices[starts], return_index=True, return_counts=True
    )
    fingerprints = np.zeros(len(texts), dtype=np.int64)
    for bit in range(64):
        fingerprints[non_empty] |= (
            2 * np.add.reduceat(hashes >> bit & 1, boundaries) > n_shingles
        ).astype(np.int64) << bit
    return pa.array(fingerprints)


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")


def _build_candidate_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield DataFrames of fingerprints in size-bounded buckets, so every pair within ``max_distance`` shares a bucket.

    A bucket holds the fingerprints with the same ``value`` under a ``mask``. It is split on blocks of the bits in which
    they differ, so each split shrinks it. A bucket with no more varying bits than blocks is already small.
    """
    n_blocks = max_distance + 1
    bucket_limit = max(bucket_limit, 2**max_distance)
    block_masks = lit(
        [int((1 << np.arange(block, 64, n_blocks)).sum()) for block in range(n_blocks)]
    )
    bucketed = scratch.table(
        _assign_buckets(fingerprints.withColumn("masks", block_masks))
    )
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        bucket_stats = bucketed.groupBy(*_BUCKET_KEY).agg(
            count("*").alias("n"), varying_bits.alias("varying")
        )
        masks = _extend_mask_by_block(col("mask"), col("varying"), n_blocks)
        skewed_buckets = find_skewed_groups(
            bucket_stats.select(*_BUCKET_KEY, "n", masks.alias("masks")), bucket_limit
        )
        if skewed_buckets is None:
            yield bucketed
            return
        yield bucketed.join(skewed_buckets, _BUCKET_KEY, "left_anti")
        bucketed = scratch.table(
            _assign_buckets(bucketed.join(skewed_buckets, _BUCKET_KEY)).distinct()
        )


def _assign_buckets(fingerprints: DataFrame) -> DataFrame:
    exploded = fingerprints.select("fingerprint", explode("masks").alias("mask"))
    return exploded.withColumn("value", col("fingerprint").bitwiseAND(col("mask")))


def _extend_mask_by_block(mask: Column, varying_bits: Column, n_blocks: int) -> Column:
    """Distribute ``varying_bits`` round-robin into blocks and return an array of ``mask`` ORed with each block."""
    single_bits = expr("transform(sequence(0, 63), bit -> shiftleft(1L, bit))")
    bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(varying_bits) != 0)

    def extend_mask(block: Column) -> Column:
        block_bits = F.filter(bits, lambda _, index: index % n_blocks == block)
        return aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(n_blocks - 1)), extend_mask)


def _verify_candidate_pairs(max_distance: int, buckets: GroupedBatch):
    """Self-join each bucket, keep pairs within ``max_distance``, and connect each member to its component's minimum."""
    fingerprints = buckets["fingerprint"]
    bits = fingerprints.view(np.uint64)
    rows = np.arange(len(fingerprints))
    n_following = buckets.ends[buckets.of_row] - rows - 1
    pairs = [np.empty((2, 0), dtype=np.int64)]
    for offset in range(1, n_following.max() + 1):
        rows = rows[n_following[rows] >= offset]
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        pairs.append(np.stack([matches, matches + offset]))
    roots = fingerprints[
        label_components(len(fingerprints), *np.concatenate(pairs, axis=1))
    ]
    return [], {
        "node": fingerprints[roots != fingerprints],
        "other": roots[roots != fingerprints],
    }
