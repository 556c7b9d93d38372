"""Brute-force reference implementations of the operators, for small inputs."""

import re
from collections import Counter

import numpy as np
import xxhash


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node of a symmetric adjacency matrix with the smallest node index in its component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels,
        new_labels := np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        ),
    ):
        labels = new_labels
    return labels.tolist()


def cluster_fingerprints(fingerprints: list[int], max_distance: int = 3) -> list[int]:
    bits = np.array([value % 2**64 for value in fingerprints], dtype=np.uint64)
    return find_connected_components(
        np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    )


def find_repeated_spans(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """Return each text's maximal spans covered by ``length``-byte windows that occur more than once in the corpus."""
    windows = [
        [text[start : start + length] for start in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    spans = []
    for text, text_windows in zip(texts, windows):
        covered = bytearray(len(text))
        for start, window in enumerate(text_windows):
            if counts[window] > 1:
                covered[start : start + length] = b"\1" * length
        spans.append([match.span() for match in re.finditer(b"\1+", covered)])
    return spans


def find_repeated_word_spans(
    texts: list[bytes], length: int, n_words: int
) -> list[list[tuple[int, int]]]:
    """Like ``find_repeated_spans``, but also match n-grams of ``n_words`` words, including their inner whitespace."""
    words = [list(re.finditer(rb"[^\x20\x09-\x0D]+", text)) for text in texts]
    windows = [
        [
            (first.start(), last.end())
            for first, last in zip(text_words, text_words[n_words - 1 :])
        ]
        for text_words in words
    ]
    counts = Counter(
        text[start:end]
        for text, text_windows in zip(texts, windows)
        for start, end in text_windows
    )
    spans = []
    for text, text_windows, byte_spans in zip(
        texts, windows, find_repeated_spans(texts, length)
    ):
        covered = bytearray(len(text))
        for start, end in byte_spans + [
            (start, end) for start, end in text_windows if counts[text[start:end]] > 1
        ]:
            covered[start:end] = b"\1" * (end - start)
        spans.append([match.span() for match in re.finditer(b"\1+", covered)])
    return spans


def split_around_spans(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    return [
        text[start:end]
        for (_, start), (end, _) in zip([(0, 0), *spans], [*spans, (len(text), 0)])
    ]
