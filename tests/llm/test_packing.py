import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from roompulse.llm import packing, queries
from roompulse.llm.bpe import load_tokenizer, get_vocabulary_path
from tests.llm.tables import (
    make_dataframe,
    generate_random_text,
    write_table,
    to_sorted_tuples,
)


def pack_sequentially(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining = sorted(lengths, reverse=True)
    bins = []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        free_space = capacity - sum(current_bin[:-1])
        candidates = sorted([*remaining, current_bin[-1]], reverse=True)
        pairs = [
            pair
            for pair in itertools.combinations(candidates, 2)
            if current_bin[-1] < sum(pair) <= free_space
        ]
        if len(current_bin) > 1 and pairs:
            current_bin[-1:] = best_pair = max(
                pairs, key=lambda pair: (sum(pair), pair[1])
            )
            remaining = sorted(
                (Counter(candidates) - Counter(best_pair)).elements(), reverse=True
            )
        bins.append(sorted(current_bin))
    return bins


def pack_with_plan(lengths: list[int], capacity: int) -> list[list[int]]:
    plan = packing.best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pattern.elements()) for pattern, repeats in plan for _ in range(repeats)
    ]


def test_swapping_shortest_piece_for_pair_saves_a_sequence():
    assert pack_with_plan([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


@pytest.mark.parametrize("seed", range(20))
def test_histogram_plan_matches_sequential_packing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 41), rng.randint(2, 20)), k=120)
    assert pack_with_plan(lengths, 40) == pack_sequentially(lengths, 40)


def test_pieces_cover_all_tokens_and_pack_densely(spark, sample_documents, tmp_path):
    reference_tokenizer = Tokenizer.from_file(
        get_vocabulary_path(queries.TOKENIZER_FILE)
    )
    texts = [
        None,
        "",
        "a " * 2_047,
        "a " * 2_048,
        "a " * 50_000,
        *(row["text"] for row in sample_documents),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*reference_tokenizer.encode(text or "").ids, 0], dtype="<u4"
        )
        for piece_index, chunk in enumerate(
            np.split(token_ids, range(2_048, len(token_ids), 2_048))
        ):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    piece_index * 2_048,
                    len(chunk),
                    zlib.crc32(chunk.tobytes()),
                )
            )

    result = queries.packed_sequences(spark, write_table(tmp_path, "documents", rows))
    assert result.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    actual = to_sorted_tuples(result)
    sequence_lengths = defaultdict(int)
    assert [row[:5] for row in actual] == to_sorted_tuples(expected)
    for sequence_id, offset, length in sorted(
        (row[5], row[6], row[3]) for row in actual
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 2_048
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 2_048 + 2


def test_assembled_sequences_contain_token_ids_of_each_piece(spark):
    rng = random.Random(1)
    tokenizer = load_tokenizer(get_vocabulary_path(queries.TOKENIZER_FILE))
    documents = make_dataframe(
        spark,
        "documents",
        [(doc_id, generate_random_text(rng, doc_id % 12)) for doc_id in range(200)],
    )
    packed = packing.pack_pieces(
        packing.tokenize_into_pieces(documents, tokenizer, capacity=16), capacity=16
    )
    sequence_bytes = dict(
        to_sorted_tuples(packing.assemble_sequences(packed), "sequence_id", "ids")
    )
    pieces = to_sorted_tuples(packed, "sequence_id", "offset", "ids")
    assert all(
        sequence_bytes[sequence_id][4 * offset :].startswith(chunk)
        for sequence_id, offset, chunk in pieces
    )
    assert sum(map(len, sequence_bytes.values())) == sum(
        len(chunk) for *_, chunk in pieces
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(
            spark.createDataFrame(
                [(1, 0, 17), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            16,
        )
