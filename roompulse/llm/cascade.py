"""Exact set membership using a Bloom filter cascade (Larisch et al., "CRLite", 2017).

The first level encodes the member keys, the second encodes the first level's false positives within a known
universe, the third encodes the members that match the second, and so on until no false positives remain. The
first level to reject a key determines whether it is a member. The result is exact for every key in the universe
and takes a few bytes per member, so tasks can check membership without a join.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    col,
    explode,
    expr,
    flatten,
    lit,
    shiftright,
    transform,
    xxhash64,
)

from roompulse.llm.arrays import to_list_array, make_batched_udf, get_offsets
from roompulse.sources.folders import Scratch

MAX_CASCADE_BYTES = 256 << 20

# Levels after the first have a false positive rate of 1/16, which keeps the cascade shallow.
_LATER_LEVEL_PROBES = 4


class BloomCascade:
    """A Bloom filter cascade, stored as one ``(number of probes, bits)`` pair per level."""

    def __init__(self, levels: Sequence[tuple[int, np.ndarray]] = ()):
        self.levels = tuple(levels)

    @property
    def n_bytes(self) -> int:
        return sum(bits.nbytes for _, bits in self.levels)

    def contains(self, keys: Column) -> Column:
        """Check membership for each key in an array column."""
        return self.contains_digests(flatten(transform(keys, _hash_key)))

    def contains_digests(self, digests: Column) -> Column:
        """Check membership for pre-hashed keys, given as a flat array with two integers per key."""
        return make_batched_udf(self._answer, "array<boolean>")(digests)

    def _answer(self, digests: pa.ListArray) -> pa.ListArray:
        hash_pairs = _digests_to_numpy(digests)
        is_member = np.zeros(len(hash_pairs), dtype=bool)
        candidates = np.arange(len(hash_pairs))
        for depth, (n_probes, bits) in enumerate(self.levels):
            for probe in range(n_probes):
                positions = _position(hash_pairs[candidates], depth, probe, len(bits))
                candidates = candidates[
                    bits[positions >> 6] >> (positions & 63) & 1 == 1
                ]
            is_member[candidates] = depth % 2 == 0
        return to_list_array(is_member, get_offsets(digests) // 2)


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade that distinguishes the ``key`` values in ``members_df`` from the rest of ``universe_df``.

    Both inputs may contain duplicates. The universe is scanned twice and only its few false positives are
    shuffled. Raises ValueError before allocating a level that would take the cascade over ``max_bytes``. Size is
    linear in the number of members and only logarithmic in the size of the universe.
    """
    digest = _hash_key(col("key")).alias("digest")
    with Scratch(members_df.sparkSession) as scratch:
        member_digests = scratch.table(
            members_df.select(digest).distinct().withColumn("listed", lit(True))
        )
        n_members = member_digests.count()
        if n_members == 0:
            return BloomCascade()
        n_keys = universe_df.agg(approx_count_distinct(xxhash64("key"))).first()[0]
        # Size the first level to produce about as many false positives as there are members.
        n_probes = max(1, math.ceil(math.log2(max(n_keys, 1) / n_members)))
        cascade = _add_level(
            BloomCascade(), member_digests, n_members, n_probes, max_bytes
        )

        matched_df = universe_df.select(digest, lit(False).alias("listed")).filter(
            _cascade_contains(cascade)
        )
        keys_df = scratch.table(
            member_digests.union(matched_df)
            .groupBy("digest")
            .agg(F.max("listed").alias("listed"))
        )
        while True:
            misclassified_df = scratch.table(
                keys_df.filter(_cascade_contains(cascade) != col("listed"))
            )
            n_misclassified = misclassified_df.count()
            if n_misclassified == 0:
                return cascade
            cascade = _add_level(
                cascade,
                misclassified_df,
                n_misclassified,
                _LATER_LEVEL_PROBES,
                max_bytes,
            )


def _add_level(
    cascade: BloomCascade,
    keys_df: DataFrame,
    n_keys: int,
    n_probes: int,
    max_bytes: int,
) -> BloomCascade:
    n_words = math.ceil(n_keys * n_probes / math.log(2) / 64)
    depth = len(cascade.levels)
    if cascade.n_bytes + 8 * n_words > max_bytes:
        raise ValueError(
            f"The cascade needs more than {max_bytes} bytes; raise max_bytes or split the list."
        )

    def get_bit_positions(digests: pa.ListArray) -> pa.ListArray:
        probes = np.stack(
            [
                _position(_digests_to_numpy(digests), depth, probe, n_words)
                for probe in range(n_probes)
            ],
            axis=1,
        )
        return to_list_array(probes.ravel(), np.arange(len(digests) + 1) * n_probes)

    words = (
        keys_df.select(
            explode(
                make_batched_udf(get_bit_positions, "array<bigint>")("digest")
            ).alias("at")
        )
        .groupBy(shiftright("at", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(at & 63))")).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(n_words, dtype=np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return BloomCascade([*cascade.levels, (n_probes, bits)])


def _cascade_contains(cascade: BloomCascade) -> Column:
    return cascade.contains_digests(col("digest"))[0]


def _hash_key(key: Column) -> Column:
    """Hash a key to a 128-bit digest, stored as two 64-bit integers."""
    return array(xxhash64(lit(1), key), xxhash64(lit(2), key))


def _digests_to_numpy(digests: pa.ListArray) -> np.ndarray:
    return digests.flatten().to_numpy().view(np.uint64).reshape(-1, 2)


def _position(
    hash_pairs: np.ndarray, depth: int, probe: int, n_words: int
) -> np.ndarray:
    """Return each key's bit position for a level and probe, using double hashing and the SplitMix64 finalizer."""
    mixed = hash_pairs[:, 0] + hash_pairs[:, 1] * np.uint64(64 * depth + probe)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return (mixed % np.uint64(64 * n_words)).astype(np.int64)
