import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roompulse.llm import language, queries
from tests.llm.tables import make_dataframe, generate_random_text, to_sorted_tuples

VOCABULARY = language.Vocabulary([b" a", b"ab", b"ba", b"aba", b" abab", "é".encode()])
PIECES = VOCABULARY.pieces.to_pylist()


@pytest.fixture(scope="module")
def model():
    return language.LanguageModel(
        VOCABULARY,
        ["x", "y"],
        np.random.default_rng(0).dirichlet([1] * len(PIECES), 2).T,
    )


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefix_matches = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefix_matches
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


def enumerate_weighted_segmentations(
    model, word: str, lang_index: int
) -> list[tuple[float, list[int]]]:
    return [
        (math.prod(model.probabilities[segmentation, lang_index]), segmentation)
        for segmentation in enumerate_segmentations(f" {word}".encode())
    ]


def test_likelihood_sums_over_all_segmentations(model):
    texts = ["ababa", " ABAB\n é  baé ababa ", "", "z"]
    expected = [
        [
            sum(
                math.log(
                    sum(
                        p
                        for p, _ in enumerate_weighted_segmentations(
                            model, word, lang_index
                        )
                    )
                )
                for word in words
            )
            for lang_index in range(2)
        ]
        for words in (text.lower().split() for text in texts)
    ]
    assert model.log_likelihoods(pa.array(texts)) == pytest.approx(np.array(expected))


def test_long_word_is_scored_without_truncation(model):
    letter_log_probs, space_log_probs = np.log(
        model.probabilities[[PIECES.index(b"z"), PIECES.index(b" ")]]
    )
    expected = space_log_probs + 500_000 * letter_log_probs
    assert model.log_likelihoods(pa.array(["z" * 500_000]))[0] == pytest.approx(
        expected, rel=1e-9
    )


def test_expected_counts_average_over_all_segmentations(model):
    word_counts = [(0, "ababa", 3), (1, "ababa", 1), (1, "baé", 2)]
    expected = np.zeros(model.probabilities.shape)
    for lang_index, word, count in word_counts:
        segmentations = enumerate_weighted_segmentations(model, word, lang_index)
        for probability, segmentation in segmentations:
            np.add.at(
                expected[:, lang_index],
                segmentation,
                count * probability / sum(p for p, _ in segmentations),
            )
    lang_indices, words, counts = zip(*word_counts)
    assert model.expected_counts(
        np.array(lang_indices), pa.array(words), np.array(counts)
    ) == pytest.approx(expected)


def test_predicts_language_of_held_out_documents(spark, larger_sample_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{larger_sample_dir}/documents.parquet").to_pylist()
    }
    result = to_sorted_tuples(queries.predicted_languages(spark, larger_sample_dir))
    match_counts = Counter(
        labels[doc_id] == predicted
        for doc_id, held_out, predicted, _ in result
        if held_out
    )
    assert len(result) == len(labels) and all(0 <= score <= 1 for *_, score in result)
    assert (
        match_counts.total() > 300 and match_counts[True] >= 0.99 * match_counts.total()
    )


def test_prediction_handles_edge_cases_ties_and_long_texts(spark):
    rng = random.Random(3)
    training_data = [
        (None, generate_random_text(rng, 30, alphabet), lang)
        for lang, alphabet in [("x", "ab"), ("y", "cd")] * 40
    ]
    training_data = make_dataframe(
        spark,
        "documents",
        [*training_data, (1, None, "no text"), (2, "no label", None)],
    )
    model = language.train_language_model(
        training_data, VOCABULARY, documents_per_language=10, iterations=2
    )
    texts = [None, "", "12 + 3 ?", "ABBA", "ab " * 20_000 + "cd " * 200_000, "zz"]
    predictions_df = language.with_language(
        make_dataframe(spark, "documents", enumerate(texts)), model
    )
    predictions = to_sorted_tuples(predictions_df, "doc_id", "lang_pred", "score")
    assert model.languages == ["x", "y"]
    assert [prediction[1:] for prediction in predictions[:5]] == [("und", 0)] * 3 + [
        ("x", pytest.approx(1)),
        ("y", 1),
    ]

    tied_model = language.LanguageModel(
        VOCABULARY, ["x", "y"], model.probabilities[:, [0, 0]]
    )
    tied_df = language.with_language(
        make_dataframe(spark, "documents", [(1, "ab")]), tied_model
    )
    assert to_sorted_tuples(tied_df, "lang_pred", "score") == [("x", 0.5)]


def test_training_deduplicates_texts(spark):
    rows = [(1, "abba", "x"), (2, "baba é", "x")]
    baseline_model, model_with_duplicates = (
        language.train_language_model(
            make_dataframe(spark, "documents", rows + rows[:1] * n_duplicates),
            VOCABULARY,
            iterations=1,
        )
        for n_duplicates in (0, 500)
    )
    assert model_with_duplicates.probabilities == pytest.approx(
        baseline_model.probabilities
    )


def test_predicts_undetermined_when_trained_without_labels(spark):
    documents = make_dataframe(spark, "documents", [(1, "some words")])
    predictions_df = language.with_language(
        documents, language.train_language_model(documents, VOCABULARY)
    )
    assert to_sorted_tuples(predictions_df, "lang_pred", "score") == [("und", 0)]
