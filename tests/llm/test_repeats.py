import hashlib
import random
from collections import defaultdict

import pytest

from roompulse.llm import queries, repeats
from roompulse.llm.suffixes import (
    Segment,
    TextSegmenter,
    aligned_bytes,
    maximal_repeats,
    split_by_pivot,
)
from roompulse.sources.folders import Scratch
from tests.llm import plain
from tests.llm.tables import (
    make_dataframe,
    generate_random_text,
    write_table,
    to_sorted_tuples,
)


def find_maximal_repeats_brute_force(
    texts: list[bytes], min_length: int
) -> dict[bytes, list[tuple[int, int]]]:
    occurrences = defaultdict(list)
    for row, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences[text[start:end]].append((row, start))

    def differs_at_offset(positions, offset):
        return (
            len(
                {
                    (
                        texts[row][pos + offset]
                        if 0 <= pos + offset < len(texts[row])
                        else ~row
                    )
                    for row, pos in positions
                }
            )
            > 1
        )

    return {
        data: positions
        for data, positions in occurrences.items()
        if differs_at_offset(positions, -1) and differs_at_offset(positions, len(data))
    }


@pytest.mark.parametrize("seed", range(10))
def test_finds_all_maximal_repeats_and_occurrences_per_seed(seed):
    rng = random.Random(seed)
    segments_by_seed = defaultdict(list)
    for text in (
        bytes(rng.choices(b"\0a", [3, 1], k=rng.randint(12, 200))) for _ in range(12)
    ):
        for start, end, anchor, seed_hash in zip(*TextSegmenter(12, 8).cut(text)):
            segments_by_seed[seed_hash].append((text[start:end], int(anchor - start)))
    for raw_segments in segments_by_seed.values():
        distinct = sorted(set(raw_segments))
        segments = [
            Segment(*segment, raw_segments.count(segment)) for segment in distinct
        ]
        expected = {
            data: (
                len(positions),
                {
                    (distinct.index(raw_segments[row]), start)
                    for row, start in positions
                },
            )
            for data, positions in find_maximal_repeats_brute_force(
                [data for data, _ in raw_segments], 12
            ).items()
        }
        assert {
            r.data: (r.n_occurrences, set(r.places))
            for r in maximal_repeats(segments, 12, True)
        } == expected


def test_segments_cover_each_window_once_and_are_shift_invariant():
    text = random.Random(8).randbytes(100_000)
    segmenter = TextSegmenter(400, 256)
    starts, ends, _, seeds = segmenter.cut(text)
    assert [starts[0], *(ends - 399)] == [*starts, len(text) - 399]
    shifted_starts, _, _, shifted_seeds = segmenter.cut(text[777:])
    assert set(zip(shifted_starts[1:] + 777, shifted_seeds[1:])) <= set(
        zip(starts, seeds)
    )


def test_pivot_split_covers_each_window_once_and_assigns_equal_windows_to_same_branch():
    text = bytes(random.Random(15).choices(b"\0a", [3, 1], k=1_500))
    segments_by_seed = defaultdict(set)
    for start, end, anchor, seed_hash in zip(*TextSegmenter(12, 8).cut(text)):
        segments_by_seed[seed_hash].add(
            aligned_bytes(text[start:end], int(anchor - start))
        )
    for segments in segments_by_seed.values():
        for pivot in segments:
            branch_by_window = {}
            for segment in segments:
                parts = split_by_pivot(segment, pivot, 12)
                windows = [
                    (pos, branch)
                    for start, end, branch in parts
                    for pos in range(start, end - 11)
                ]
                assert [pos for pos, _ in windows] == list(
                    range(len(segment.data) - 11)
                )
                for pos, branch in windows:
                    window = segment.data[pos : pos + 12]
                    assert branch_by_window.setdefault(window, branch) == branch
                    assert (branch is None) == (window in pivot.data)


def test_repeat_removal_matches_brute_force(spark, sample_documents, tmp_path):
    rng = random.Random(9)
    at_threshold, below_threshold, intra_doc_repeat = (
        generate_random_text(rng, 200, "abcdefgh")[:size] for size in (400, 399, 700)
    )
    texts = [
        None,
        "",
        f"1{at_threshold}2",
        f"3{at_threshold}",
        f"1{below_threshold}2",
        f"3{below_threshold}4",
        f"{intra_doc_repeat}é{intra_doc_repeat}",
    ]
    texts += [
        "x" * 400,
        "y" * 401,
        "ab" * 20_000,
        at_threshold[:200],
        at_threshold[200:],
        generate_random_text(rng, 15_000) + intra_doc_repeat,
    ]
    texts += [
        f"<{(generate_random_text(rng, 80)[:period] * 3_000)[:3_000]}>"
        for period in (1, 7, 144, 145, 146, 256, 300)
    ]
    rows = [
        *enumerate(texts + [row["text"] for row in sample_documents[:100]]),
        *[(None, generate_random_text(rng, 90))] * 2,
    ]
    encoded = [(text or "").encode() for _, text in rows]
    word_only_spans = plain.find_repeated_word_spans(
        encoded, max(map(len, encoded)) + 1, 51
    )
    expected = []
    for (doc_id, _), data, spans, passages in zip(
        rows, encoded, plain.find_repeated_spans(encoded, 400), word_only_spans
    ):
        retained_bytes = b"".join(plain.split_around_spans(data, spans))
        removal_stats = (
            doc_id,
            len(data),
            len(data) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        expected.append(
            (*removal_stats, sum(end - start for start, end in passages), len(passages))
        )
    assert (
        to_sorted_tuples(
            queries.repeated_passages(spark, write_table(tmp_path, "documents", rows))
        )
        == expected
    )


def test_repeat_over_50_words_and_under_400_bytes_is_reported_but_not_removed(
    spark, tmp_path
):
    rng = random.Random(13)
    at_threshold, below_threshold = (
        generate_random_text(rng, size, "abcdefgh") for size in (51, 50)
    )
    assert len(at_threshold) < 390
    texts = [
        f"één {at_threshold} two",
        f"{at_threshold}\nthree {at_threshold}",
        f"four {below_threshold} five",
        f"six {below_threshold}",
    ]
    result = queries.repeated_passages(
        spark, write_table(tmp_path, "documents", enumerate(texts))
    )
    assert to_sorted_tuples(
        result,
        "doc_id",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "n_passage_bytes",
        "n_passages",
    ) == [
        (
            doc_id,
            0,
            0,
            hashlib.sha256(text.encode()).hexdigest(),
            count * len(at_threshold),
            count,
        )
        for doc_id, (text, count) in enumerate(zip(texts, [1, 2, 0, 0]))
    ]


def test_listing_passages_requires_min_words(spark):
    with pytest.raises(ValueError, match="min_words"):
        repeats.remove_repeats(
            make_dataframe(spark, "documents", []), listed_as="passages"
        )


def test_skewed_seeds_are_reprocessed_without_missing_repeats(spark):
    rng = random.Random(10)
    shared_text = generate_random_text(rng, 30, "abcdefgh")[:50]
    texts = [
        f"{generate_random_text(rng, 6, 'xy')}{shared_text}{generate_random_text(rng, 6, 'xy')}"
        for _ in range(150)
    ]
    deduplicated = repeats.remove_repeats(
        make_dataframe(spark, "documents", enumerate(texts)),
        min_length=58,
        stretches_per_seed=4,
    )
    result = to_sorted_tuples(deduplicated, "doc_id", "removed", "length")
    expected = plain.find_repeated_spans([t.encode() for t in texts], 58)
    assert 20 < sum(map(bool, expected)) < 140
    assert [
        ([tuple(span.values()) for span in spans], passthrough)
        for _, spans, passthrough in result
    ] == [(expected_spans, "length") for expected_spans in expected]


def test_near_duplicates_and_shared_passage_do_not_cause_row_explosion(
    spark, monkeypatch
):
    rng = random.Random(14)
    row_counts = []
    original_write = Scratch.table
    words = generate_random_text(rng, 110).split()
    passage = generate_random_text(rng, 70)
    edit_positions = [rng.randrange(len(words)) for _ in range(1_000)]
    texts = [
        " ".join([*words[:pos], generate_random_text(rng, 1), *words[pos + 1 :]])
        for pos in edit_positions
    ]
    texts += [
        f"{generate_random_text(rng, 30)} {passage} {generate_random_text(rng, 30)}"
        for _ in range(1_000)
    ]

    def table_spy(scratch, df):
        table = original_write(scratch, df)
        row_counts.append(table.count())
        return table

    monkeypatch.setattr(Scratch, "table", table_spy)
    deduplicated = repeats.remove_repeats(
        make_dataframe(spark, "documents", enumerate(texts)),
        min_words=51,
        listed_as="passages",
    )
    encoded = [text.encode() for text in texts]
    expected = zip(
        plain.find_repeated_spans(encoded, 400),
        plain.find_repeated_word_spans(encoded, max(map(len, encoded)) + 1, 51),
    )
    assert [
        tuple([tuple(span.values()) for span in spans] for spans in span_lists)
        for _, *span_lists in to_sorted_tuples(
            deduplicated, "doc_id", "removed", "passages"
        )
    ] == list(expected)
    assert max(row_counts) < 6 * len(texts)


def test_removal_by_words_and_bytes_matches_brute_force_with_skewed_seeds(spark):
    rng = random.Random(12)
    shared_text, passage, intra_doc_repeat, duplicate_text = (
        generate_random_text(rng, size) for size in (10, 12, 12, 12)
    )
    affixes = [" ".join(rng.choices(["x", "y", "xy", "é"], k=3)) for _ in range(80)]
    texts = [
        f"{prefix} {shared_text} {suffix}"
        for prefix, suffix in zip(affixes[::2], affixes[1::2])
    ]
    texts += [
        None,
        "",
        " " * 50,
        "z" * 50,
        "y" * 121,
        f"{intra_doc_repeat}\t{intra_doc_repeat}",
        "a b " * 25,
        "c " * 12,
        "d " * 13,
    ]
    texts += [
        passage,
        f"\r\n{passage}\x0b",
        f"un{passage}",
        f"{passage}s",
        passage.replace(" ", "\n", 1),
    ]
    texts += [
        f"{generate_random_text(rng, 32_760)} {passage} {generate_random_text(rng, 40)}"
    ]
    texts += [
        "".join(rng.choices(["p ", "q ", "p\n", "q"], [9, 9, 1, 1], k=60))
        for _ in range(20)
    ]
    rows = [*enumerate(texts), *[(None, duplicate_text)] * 2]
    encoded = [(text or "").encode() for _, text in rows]
    expected = plain.find_repeated_word_spans(encoded, 120, 12)
    assert (
        sum(map(bool, plain.find_repeated_spans(encoded, 120))) == 1
        and sum(map(bool, expected)) > 40
    )
    deduplicated = repeats.remove_repeats(
        make_dataframe(spark, "documents", rows),
        min_length=120,
        stretches_per_seed=4,
        min_words=12,
    )
    assert [
        ([tuple(span.values()) for span in spans], retained_bytes)
        for _, spans, retained_bytes in to_sorted_tuples(
            deduplicated, "doc_id", "removed", "kept"
        )
    ] == [
        (expected_spans, b"".join(plain.split_around_spans(data, expected_spans)))
        for data, expected_spans in zip(encoded, expected)
    ]


def test_long_repeat_forms_single_group_with_all_occurrences(spark):
    rng = random.Random(11)
    long_repeat = generate_random_text(rng, 900, "abcdefgh")[:3_000]
    short_repeat = generate_random_text(rng, 200, "abcdefgh")[:450]
    texts = [
        f"1{long_repeat}2",
        f"33{long_repeat}4{short_repeat}5",
        f"{long_repeat}6",
        f"7{short_repeat}8{short_repeat}",
        "nothing",
    ]
    groups = defaultdict(list)
    for group_id, *occurrence in to_sorted_tuples(
        repeats.find_repeat_groups(make_dataframe(spark, "documents", enumerate(texts)))
    ):
        groups[group_id].append(tuple(occurrence))
    assert sorted(groups.values()) == [
        [(3, 450, 1, 3_003), (3, 450, 3, 1), (3, 450, 3, 452)],
        [(3, 3_000, 0, 1), (3, 3_000, 1, 2), (3, 3_000, 2, 0)],
    ]
