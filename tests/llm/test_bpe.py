import hashlib
import itertools
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roompulse.llm import queries
from roompulse.llm.automaton import TokenAutomaton
from roompulse.llm.bpe import BpeTokenizer, load_tokenizer, get_vocabulary_path
from tests.llm.tables import make_dataframe, write_table, to_sorted_tuples

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

# Synthetic texts covering tokenizer edge cases.
EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "It's 'tis I'LL x''s 12.5%",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>! x</w>y",
    "İSTANBUL ΟΔΟΣ e\u0301 J\u030c straße\u00a0b\u2003c\x1cd\x85e\x00",
    "日本語のテキスト" * 60 + " 👩‍👩‍👧",
    "b" + "a" * 30_001,
    " ".join(f"A{chr(code)}b {chr(code)}" for code in range(0x300)),
]


def apply_merges_sequentially(
    word: bytes, merges: list[tuple[int, int, int]]
) -> list[int]:
    tokens = list(word)
    for left, right, merged in merges:
        i = 0
        while i < len(tokens) - 1:
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_automaton_matches_reference_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    labels = [b"\0", b"\1"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(
            range(len(labels)), [1 / len(label) ** 2 for label in labels], k=2
        )
        if labels[left] + labels[right] not in labels:
            merges.append((left, right, len(labels)))
            labels.append(labels[left] + labels[right])
    automaton = TokenAutomaton(labels, merges)

    words = [
        bytes(word)
        for size in range(9)
        for word in itertools.product(range(2), repeat=size)
    ]
    words += [bytes(rng.choices(range(2), k=700)), b"\1" + b"\0" * 500]
    assert automaton.encode(pa.array(words)).to_pylist() == [
        apply_merges_sequentially(word, merges) for word in words
    ]
    reachable_tokens = [
        token
        for token, label in enumerate(labels)
        if apply_merges_sequentially(label, merges) == [token]
    ]
    pairs = list(itertools.product(reachable_tokens, repeat=2))
    expected_has_arc = [
        apply_merges_sequentially(labels[a] + labels[b], merges) == [a, b]
        for a, b in pairs
    ]
    assert automaton.has_arc(*np.array(pairs).T).tolist() == expected_has_arc


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE])
def both(request):
    return load_tokenizer(get_vocabulary_path(request.param)), Tokenizer.from_file(
        get_vocabulary_path(request.param)
    )


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("aAéÉ's t.<|>\n1\u0301"), min_size=1, max_size=8))
def test_token_ids_match_reference_tokenizer(both, texts):
    tokenizer, reference = both
    assert tokenizer.encode_array(pa.array(texts)).to_pylist() == [
        reference.encode(text).ids for text in texts
    ]


def test_round_trip_digests_match_reference_tokenizer(
    spark, sample_documents, tmp_path
):
    reference = Tokenizer.from_file(get_vocabulary_path(WORD_BPE))
    texts = [None, *EDGE_CASE_TEXTS, *(row["text"] for row in sample_documents)]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]

    def compute_digests(text):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    result = queries.token_round_trip(spark, write_table(tmp_path, "documents", rows))
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (doc_id, *compute_digests(text)) for doc_id, text in rows
    )


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer = load_tokenizer(get_vocabulary_path(BYTE_BPE))
    encoded = tokenizer.tokenize(
        make_dataframe(spark, "documents", enumerate(EDGE_CASE_TEXTS))
    )
    decoded = encoded.select("doc_id", tokenizer.decode("ids"), "`odd.name`")
    assert to_sorted_tuples(decoded) == [
        (doc_id, text, "odd.name") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_null_and_unknown_ids_are_skipped(spark):
    ids = spark.createDataFrame([(None,), ([0, None, -5, 10**6, 1],)], "ids array<int>")
    assert to_sorted_tuples(
        ids.select(load_tokenizer(get_vocabulary_path(WORD_BPE)).decode("ids"))
    ) == [("",), ('! "',)]


def test_rejects_dropout_and_out_of_order_merges():
    spec = json.loads(Path(get_vocabulary_path(WORD_BPE)).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="dropout"):
        BpeTokenizer({**spec, "model": {**spec["model"], "dropout": 0.1}})
    with pytest.raises(ValueError, match="before any merge uses it"):
        TokenAutomaton([b"a", b"aa", b"aaa"], [(1, 0, 2), (0, 0, 1)])
