"""Predefined jobs that apply each operator to a whole table. Each takes a SparkSession and the data directory.

Where an operator's output is as large as the corpus, the job returns digests of it instead.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from roompulse.llm import (
    chat,
    language,
    nearest,
    packing,
    repeats,
    sharding,
    simhash,
    urls,
)
from roompulse.llm.bpe import load_tokenizer, get_vocabulary_path
from roompulse.llm.similar_vectors import find_near_duplicate_vectors
from roompulse.sources.folders import materialize_as_parquet
from roompulse.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
LANGUAGE_PIECES_FILE = "byte_bpe_multi_50k.tiktoken"
N_SHARDS = 16

# Each rule is (host, path, verdict).
URL_RULES = [
    ("org", "/", urls.ALLOW),
    ("example.org", "/es/", urls.BLOCK),
    ("example.org", "/en/1", urls.BLOCK),
    ("com", "/fr/", urls.ALLOW),
    ("com", "/de/", urls.BLOCK),
]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir`` without enforcing a schema."""
    return ensure_min_partitions(spark.read.parquet(table_path(data_dir, "documents")))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a stored table if it has fewer partitions than cores. Otherwise return it without a shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def load_language_vocabulary(tokenizer_dir: str | None = None) -> language.Vocabulary:
    """Load the subword vocabulary used for language identification."""
    return language.Vocabulary.from_ranks(
        get_vocabulary_path(LANGUAGE_PIECES_FILE, tokenizer_dir)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule from ``URL_RULES``. Unmatched pages are allowed."""
    rules = spark.createDataFrame(
        pa.table(list(map(list, zip(*URL_RULES))), names=["host", "path", "verdict"])
    )
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    return urls.apply_url_rules(pages, rules).drop("url")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, keeping identical texts in the same shard."""
    summaries = read_documents(spark, data_dir).select(
        "doc_id",
        sharding.text_size("text").alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        sharding.text_group_key("text").alias("group"),
    )
    sharded = sharding.assign_shards(
        materialize_as_parquet(summaries), N_SHARDS, col("group"), col("size")
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer = load_tokenizer(get_vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    encoded = tokenizer.tokenize(
        read_documents(spark, data_dir).select("doc_id", "text"), round_trip=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, excluding the third flagged as ``held_out`` from training."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    documents = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    model = language.train_language_model(
        documents.filter("NOT held_out"), load_language_vocabulary(tokenizer_dir)
    )
    return language.with_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all embeddings, of each embedding whose id is divisible by 100."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest.search(
        nearest.build_index(embeddings), embeddings.filter(col("vec_id") % 100 == 0)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeats of 400 bytes or more, returning per-document statistics and a digest of the remaining text.

    A repeated passage of over 50 words is kept if it is under that byte threshold. ``n_passage_bytes`` and
    ``n_passages`` count the bytes and maximal spans covered by all repeats of over 50 words, removed or not.
    """

    def sum_span_bytes(spans_col: str) -> Column:
        return aggregate(
            spans_col, expr("0L"), lambda acc, span: acc + span["end"] - span["start"]
        )

    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return repeats.remove_repeats(
        documents, min_words=repeats.MIN_REPEAT_WORDS, listed_as="passages"
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        sum_span_bytes("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        sum_span_bytes("passages").alias("n_passage_bytes"),
        size("passages").cast("bigint").alias("n_passages"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as training examples, then hash the turns and loss text parsed from those examples alone."""
    template = chat.ChatTemplate()
    examples = chat.build_training_examples(turns, template, keep_unanswered=True)
    parsed = examples.groupBy("conv_id").agg(
        template.turns(F.max(when(col("is_complete"), col("text")))).alias("turns"),
        sort_array(
            collect_list(
                struct("n_turns", chat.extract_loss_text(template).alias("text"))
            )
        ).alias("replies"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_text = array_join("replies.text", "")
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def piece_placements(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each piece's placement and a checksum of its token ids."""
    pieces = packing.tokenize_into_pieces(
        documents, load_tokenizer(get_vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``piece_placements`` of all documents."""
    return piece_placements(read_documents(spark, data_dir), tokenizer_dir)


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id among its near duplicates."""
    clusters = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, the smallest id in its group, and whether it has that id."""
    return find_near_duplicate_vectors(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    ).rows
