"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. Every result is
materialized as Parquet, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, length, octet_length, size, when

from roompulse.llm import language, queries, repeats, simhash
from roompulse.llm.frames import temp_column_name
from roompulse.sources.folders import materialize_as_parquet
from roompulse.sources.tables import table_path

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or have a top language score below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the labelled documents. If there are none, the score filter is skipped.
    """
    docs = queries.ensure_min_partitions(docs)
    model = language.train_language_model(docs, queries.load_language_vocabulary())
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(model.predict("text")["score"] >= MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(queries.ensure_min_partitions(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated passage of more than 50 words or at least 400 bytes.

    Removed spans are extended to character boundaries, and ``n_chars`` is recomputed. Documents that are removed
    entirely are dropped; documents with no removed spans are unchanged.
    """
    removed_col = temp_column_name("removed")
    kept_col = temp_column_name("kept")
    deduped_df = repeats.remove_repeats(
        queries.ensure_min_partitions(docs),
        whole_characters=True,
        names=(removed_col, kept_col),
        min_words=repeats.MIN_REPEAT_WORDS,
    )
    has_removed_spans = size(removed_col) > 0
    remaining_text = col(kept_col).cast("string")
    first_span = get(removed_col, 0)
    return (
        deduped_df.filter(
            ~has_removed_spans
            | (first_span["end"] - first_span["start"] < octet_length("text"))
        )
        .withColumn(
            "n_chars",
            when(has_removed_spans, length(remaining_text)).otherwise(col("n_chars")),
        )
        .withColumn(
            "text", when(has_removed_spans, remaining_text).otherwise(col("text"))
        )
        .drop(removed_col, kept_col)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, pack them into 2048-token sequences, and return each chunk's sequence and position."""
    return queries.piece_placements(queries.ensure_min_partitions(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
