"""Language identification using unigram models over a shared, fixed vocabulary.

Each language assigns a probability to every subword piece in the vocabulary. A word's likelihood is the sum, over
all its segmentations, of the product of the piece probabilities, computed with the forward algorithm. The
probabilities are learned by expectation-maximisation (Kudo, "Subword Regularization", 2018) over the same sum.

Texts are lower-cased and split into words, each prefixed with a space. Pieces never cross word boundaries, so a
text's likelihood is the product of its word likelihoods, and each distinct word is scored once per slice. A run
of more than ``MAX_WORD_BYTES`` without whitespace is split into several words.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit

from roompulse.llm.arrays import (
    make_batched_udf,
    clean_text,
    flatten_bytes,
    get_offsets,
    slices,
)
from roompulse.llm.frames import deterministic_random, temp_column_name
from roompulse.llm.trie import ByteTrie
from roompulse.llm.words import split_words
from roompulse.sources.folders import Scratch

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 2_000
MAX_LANGUAGES = 512
MAX_WORD_BYTES = 64

# Fraction of each language's probability mass spread uniformly over all pieces, so no text has zero likelihood.
_SMOOTHING = 0.01
# Per-byte scaling of probabilities, which keeps the longest word's likelihood from underflowing a double.
_SCALE_FACTOR = 1e4
# Target lattice size, in positions times languages.
_LATTICE_CELLS = 200_000


class Vocabulary:
    """Subword vocabulary. Includes every single byte as a fallback, so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = pa.array(
            sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""}),
            pa.binary(),
        )
        self.trie = ByteTrie(self.pieces.to_pylist())
        self.piece_at = np.full(self.trie.n_nodes, -1, dtype=np.int32)
        self.piece_at[self.trie.node_of] = np.arange(len(self.pieces))

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load a tiktoken rank file, where each line holds a Base64-encoded piece and its rank."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models stored as ``probabilities[piece, language]``. Languages are sorted and have a uniform prior."""

    vocabulary: Vocabulary
    languages: Sequence[str]
    probabilities: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the whole text's most likely language (``lang_pred``) and its probability (``score``).

        Ties go to the first language. Texts that are null or contain no letters get ``und`` with a score of 0, as
        do all texts if the model has no languages.
        """
        return make_batched_udf(
            self._predict, "struct<lang_pred: string, score: double>"
        )(clean_text(text))

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the natural log-likelihood of each text (rows) in each language (columns)."""
        words, text_indices = split_words(pc.utf8_lower(texts))
        encoded = words.dictionary_encode()
        weights = self._weights()
        word_scores = np.zeros((len(encoded.dictionary), len(self.languages)))
        for lattice in _build_lattices(
            self.vocabulary, encoded.dictionary, _LATTICE_CELLS // len(self.languages)
        ):
            sums = lattice.forward(weights.take(lattice.piece, axis=0))[lattice.last]
            np.add.at(
                word_scores,
                lattice.word,
                np.log(sums)
                - (lattice.last - lattice.first)[:, None] * np.log(_SCALE_FACTOR),
            )
        word_ids = encoded.indices.to_numpy().astype(np.intp)
        return np.stack(
            [
                np.bincount(text_indices, scores.take(word_ids), len(texts))
                for scores in word_scores.T
            ],
            axis=1,
        )

    def expected_counts(
        self, language_ids: np.ndarray, words: pa.Array, counts: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts per language over all segmentations, weighted by word count."""
        weights = self._weights().ravel()
        totals = np.zeros(self.probabilities.size)
        for lattice in _build_lattices(self.vocabulary, words, _LATTICE_CELLS):
            cells = (
                lattice.piece * len(self.languages)
                + language_ids[lattice.word][lattice.owner]
            )
            arc_weights = weights[cells, None]
            alpha = lattice.forward(arc_weights)[:, 0]
            beta = lattice.backward(arc_weights)[:, 0]
            arc_mass = alpha[lattice.source] * arc_weights[:, 0] * beta[lattice.sink]
            np.add.at(
                totals,
                cells,
                arc_mass
                / alpha[lattice.last][lattice.owner]
                * counts[lattice.word][lattice.owner],
            )
        return totals.reshape(self.probabilities.shape)

    def _weights(self) -> np.ndarray:
        lengths = np.minimum(
            np.diff(get_offsets(self.vocabulary.pieces)), MAX_WORD_BYTES
        )
        return self.probabilities * (_SCALE_FACTOR**lengths)[:, None]

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        rows_with_letters = np.flatnonzero(
            pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        )
        if self.languages and len(rows_with_letters):
            log_probs = self.log_likelihoods(texts.take(rows_with_letters))
            predictions[rows_with_letters] = log_probs.argmax(axis=1)
            scores[rows_with_letters] = 1 / np.exp(
                log_probs - log_probs.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    labelled: DataFrame,
    vocabulary: Vocabulary,
    documents_per_language: int | None = DOCUMENTS_PER_LANGUAGE,
    iterations: int = 3,
) -> LanguageModel:
    """Train on rows with non-null ``text`` and ``lang``. If there are none, the model has no languages.

    Languages with more than ``documents_per_language`` rows are downsampled to about that many by text hash;
    None disables sampling. Texts are deduplicated so that repeated ones cannot dominate a language. Spark builds
    a word count table, and each EM iteration aggregates expected piece counts over it. Only those aggregates,
    one per language and piece, are collected to the driver.
    """
    labelled = labelled.select("lang", "text").dropna()
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} labels.")
    languages = sorted(doc_counts)
    model = _estimate_model(
        vocabulary, languages, np.zeros((len(vocabulary.pieces), len(languages)))
    )
    if not languages:
        return model

    language_id = (array_position(lit(languages), col("lang")) - 1).cast("int")
    sample_fractions = lit(
        [
            (documents_per_language or doc_counts[lang]) / doc_counts[lang]
            for lang in languages
        ]
    )
    sampled = labelled.filter(
        deterministic_random("text") < get(sample_fractions, language_id)
    )
    texts = sampled.select(
        language_id.alias("language"), clean_text("text").alias("text")
    ).distinct()
    partial_counts = texts.mapInArrow(
        _count_words, "language int, word string, n bigint"
    )
    with Scratch(labelled.sparkSession) as scratch:
        word_counts = scratch.table(
            partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
        )
        for _ in range(iterations):
            expected_counts = word_counts.mapInArrow(
                partial(_expectation_step, model), "cell bigint, n double"
            )
            totals = (
                expected_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
            )
            piece_counts = np.zeros(model.probabilities.shape)
            piece_counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
            model = _estimate_model(vocabulary, languages, piece_counts)
    return model


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (see ``predict``) to every row, replacing columns of those names."""
    prediction_col = temp_column_name("guess")
    scored = documents.withColumn(prediction_col, model.predict("text"))
    return scored.withColumns(
        {name: col(prediction_col)[name] for name in ("lang_pred", "score")}
    ).drop(prediction_col)


class _Lattice:
    """Segmentation lattice for a batch of words, with an arc between two positions for each piece occurrence.

    Word ``i`` spans positions ``first[i]`` to ``last[i]``. Arcs are grouped into steps, ordered by offset within the
    word and then by length, so a step never touches a position twice and can be vectorized across all words.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        data: np.ndarray,
        offsets: np.ndarray,
        word: np.ndarray,
    ):
        self.word = word
        word_indices = np.arange(len(word))
        lengths = np.diff(offsets)
        self.first = offsets[:-1] + word_indices
        self.last = offsets[1:] + word_indices
        byte_to_word = np.repeat(word_indices, lengths)
        matches = []
        traversal = vocabulary.trie.walk(
            data, np.arange(len(data)), np.repeat(offsets[1:], lengths)
        )
        for length, (starts, nodes, _) in enumerate(traversal, start=1):
            pieces = vocabulary.piece_at.take(nodes)
            matched = np.flatnonzero(pieces >= 0)
            matches.append(
                (
                    starts.take(matched),
                    pieces.take(matched),
                    np.full(len(matched), length, dtype=np.int16),
                )
            )
        start, piece, length = map(np.concatenate, zip(*matches))

        offset_in_word = (
            np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
        ).astype(np.int16)
        step = offset_in_word.take(start) * (MAX_WORD_BYTES + 1) + length
        order = np.argsort(step, kind="stable")
        start = start.take(order)
        self.piece = piece.take(order)
        self.owner = byte_to_word.take(start)
        self.source = start + self.owner
        self.sink = self.source + length.take(order)
        step_ends = np.unique(np.cumsum(np.bincount(step))).tolist()
        self._steps = [slice(*bounds) for bounds in zip(step_ends, step_ends[1:])]

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """For each position, sum the product of arc weights over all paths from the start of the word."""
        return self._sweep(weights, self.first, self._steps, self.source, self.sink)

    def backward(self, weights: np.ndarray) -> np.ndarray:
        """For each position, sum the product of arc weights over all paths to the end of the word."""
        return self._sweep(
            weights, self.last, self._steps[::-1], self.sink, self.source
        )

    def _sweep(self, weights, start_positions, steps, sources, targets) -> np.ndarray:
        sums = np.zeros((self.last[-1] + 1, weights.shape[1]))
        sums[start_positions] = 1
        for arcs in steps:
            sums[targets[arcs]] = (
                sums.take(targets[arcs], axis=0)
                + sums.take(sources[arcs], axis=0) * weights[arcs]
            )
        return sums


def _build_lattices(
    vocabulary: Vocabulary, words: pa.Array, n_bytes: int
) -> Iterator[_Lattice]:
    """Prefix each word with a space and yield lattices of about ``n_bytes`` each that together cover all words."""
    data, offsets = flatten_bytes(pc.binary_join_element_wise(" ", words, ""))
    long_words = np.flatnonzero(np.diff(offsets) > MAX_WORD_BYTES)
    inner_splits = [
        np.arange(offsets[i] + MAX_WORD_BYTES, offsets[i + 1], MAX_WORD_BYTES)
        for i in long_words
    ]
    splits = np.sort(np.concatenate([offsets, *inner_splits]))
    word_ids = np.searchsorted(offsets, splits[:-1], side="right") - 1
    batch_bounds = np.unique(
        np.searchsorted(splits, [*range(0, len(data), n_bytes), len(data)])
    )
    for start, end in zip(batch_bounds, batch_bounds[1:]):
        yield _Lattice(
            vocabulary,
            data[splits[start] : splits[end]],
            splits[start : end + 1] - splits[start],
            word_ids[start:end],
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch["text"]):
            words, text_indices = split_words(pc.utf8_lower(batch["text"][rows]))
            occurrences = pa.table(
                {"language": batch["language"][rows].take(text_indices), "word": words}
            )
            counts = occurrences.group_by(
                ["language", "word"], use_threads=False
            ).aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "n"}).to_batches()


def _expectation_step(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(model.probabilities.shape)
    for batch in batches:
        totals += model.expected_counts(
            batch["language"].to_numpy(), batch["word"], batch["n"].to_numpy()
        )
    cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": cells, "n": totals.flat[cells]})


def _estimate_model(
    vocabulary: Vocabulary, languages: Sequence[str], counts: np.ndarray
) -> LanguageModel:
    """Build a model from smoothed relative frequencies. Languages with no counts get a uniform distribution."""
    uniform = np.full(counts.shape, 1 / len(counts))
    totals = counts.sum(axis=0)
    observed = np.divide(counts, totals, out=uniform.copy(), where=totals > 0)
    return LanguageModel(
        vocabulary, languages, (1 - _SMOOTHING) * observed + _SMOOTHING * uniform
    )
