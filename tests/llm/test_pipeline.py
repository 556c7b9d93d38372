import random
from concurrent.futures import ThreadPoolExecutor

from tokenizers import Tokenizer

import corpus_pipeline
from roompulse.llm import queries
from roompulse.llm.bpe import get_vocabulary_path
from roompulse.sources.folders import materialize_as_parquet
from tests.llm.tables import (
    make_dataframe,
    generate_random_text,
    write_table,
    to_sorted_tuples,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(16)
    original, passage, clean, prefix, suffix = (
        generate_random_text(rng, size) for size in (2_000, 100, 50, 300, 300)
    )
    # é and è share their first UTF-8 byte, so the removed span ends in the middle of a character.
    texts_with_passage = [f"{prefix}:{passage}é!", f"{passage}è{suffix}", passage]
    texts = [
        None,
        "",
        "1 2 3",
        original,
        f"{original} more",
        clean,
        *texts_with_passage,
    ]
    rows = [
        (doc_id, text, "xx", None, len(text or "")) for doc_id, text in enumerate(texts)
    ]
    data_dir = write_table(tmp_path, "documents", [*rows, rows[5]])
    docs, doc_ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize_as_parquet(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes
        docs = result
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in to_sorted_tuples(docs, "doc_id")]
        )
    assert doc_ids_by_stage == [[3, 4, 5, 5, 6, 7, 8], [3, 5, 6, 7, 8], [3, 5, 6, 7]]

    expected_texts = {3: original, 5: clean, 6: f"{prefix}:!", 7: suffix}
    expected = [
        (doc_id, text, len(text), "kept") for doc_id, text in expected_texts.items()
    ]
    assert to_sorted_tuples(docs, "doc_id", "text", "n_chars", "kept") == expected
    reference_tokenizer = Tokenizer.from_file(
        get_vocabulary_path(queries.TOKENIZER_FILE)
    )
    token_counts = (
        corpus_pipeline.pack_sequences(spark, docs, data_dir)
        .groupBy("doc_id")
        .sum("length")
    )
    assert to_sorted_tuples(token_counts) == [
        (doc_id, len(reference_tokenizer.encode(text).ids) + 1)
        for doc_id, text in expected_texts.items()
    ]


def test_removes_repeated_passages_of_at_least_51_words_or_400_bytes(spark):
    rng = random.Random(17)
    at_threshold, below_threshold = (
        generate_random_text(rng, size, "abcdefgh") for size in (51, 50)
    )
    long_word = "".join(rng.choices("abcdefgh", k=400))
    assert len(at_threshold) < 390
    texts = [f"één {at_threshold} two", f"{at_threshold}\nthree", at_threshold]
    texts += [
        f"four {below_threshold} five",
        f"six {below_threshold}",
        f"7{long_word}8",
        f"9{long_word}",
    ]
    documents = make_dataframe(
        spark,
        "documents",
        [(doc_id, text, "xx", None, len(text)) for doc_id, text in enumerate(texts)],
    )
    expected_texts = {
        0: "één  two",
        1: "\nthree",
        3: texts[3],
        4: texts[4],
        5: "78",
        6: "9",
    }
    result = corpus_pipeline.cut_repeated_passages(spark, documents, "")
    assert to_sorted_tuples(result, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]


def test_language_filter_drops_only_documents_without_letters_when_unlabelled(spark):
    documents = make_dataframe(spark, "documents", [(1, "words"), (2, "42"), (3, None)])
    assert to_sorted_tuples(
        corpus_pipeline.keep_identified_languages(spark, documents, ""), "doc_id"
    ) == [(1,)]


def test_all_jobs_return_no_rows_for_empty_tables(spark, tmp_path):
    for name in ("documents", "embeddings", "pages"):
        write_table(tmp_path, name, [])
    jobs = [
        corpus_pipeline.run,
        queries.url_verdicts,
        queries.balanced_shards,
        queries.token_round_trip,
        queries.predicted_languages,
        queries.nearest_vectors,
        queries.repeated_passages,
        queries.packed_sequences,
        queries.similar_texts,
        queries.similar_vectors,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs)
        ) == [[]] * len(jobs)
