"""Predefined queries that run each operator with its standard settings on a full corpus table.

A corpus is a directory with the Parquet tables `documents`, `labels` and `embeddings`. Where an
operator returns texts or token ids, the query returns their digests so that runs can be compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from ebbwatch.llm.bit_code_search import nearest_by_cosine
from ebbwatch.llm.columns import WHITE_SPACE, text_or_empty
from ebbwatch.llm.kd_search import largest_inner_products
from ebbwatch.llm.mixing import cyclic_weights, mix_sources
from ebbwatch.llm.pieces import round_trip
from ebbwatch.llm.quality import (
    grade_documents,
    grades_from_labels,
    train_quality_model,
)
from ebbwatch.llm.relative_lz import remove_repeated_words
from ebbwatch.llm.sharding import assign_shards
from ebbwatch.llm.simhash import near_duplicate_groups
from ebbwatch.llm.suffix_dedup import remove_repeated_bytes
from ebbwatch.llm.token_counts import count_tokens
from ebbwatch.session import add_package_to_worker_path
from ebbwatch.sources.scratch import materialize

REPEATED_WORDS = 35
REPEATED_BYTES = 200
SHINGLE_WORDS, SIMHASH_RADIUS = 3, 3
SOURCE_WEIGHTS = (3, 1, 2)
CONTEXT_TOKENS = 2048
SHARDS = 8
COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 35-word spans and return word counts and a digest of the remaining text."""
    deduped = remove_repeated_words(_read_texts(spark, folder), REPEATED_WORDS)
    normalised = trim(regexp_replace("kept_text", WHITE_SPACE, " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256(normalised).alias("kept_sha256")
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade, from toxic (0) to clean (2), and its `keep` flag."""
    graded = train_and_grade(
        _read_texts(spark, folder), read_table(spark, folder, "labels")
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "keep")


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 200-byte spans and return counts and a digest of the remaining bytes."""
    return remove_repeated_bytes(_read_texts(spark, folder), REPEATED_BYTES).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_texts(spark, folder), SHINGLE_WORDS, SIMHASH_RADIUS
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by integer inner product for each `vec_id` divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return largest_inner_products(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20, scale=64
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, as `taken`."""
    mixed = standard_mix(read_table(spark, folder, "documents"))
    n_sampled = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", n_sampled, "source", "copies"
    )


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 5 approximate nearest neighbours by cosine for each `vec_id` divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_by_cosine(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 2,048-token context."""
    counts = count_tokens(
        _read_texts(spark, folder), tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and decoded text."""
    encoded = round_trip(_read_texts(spark, folder), tokenizer_path(PIECE_MODEL))
    return encoded.select("doc_id", *piece_digests())


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight byte-balanced shards, clustered by source, language and size.

    `law` names the metric used to balance the shards. `grown_shard` is null because adding a shard
    shifts every range on the Hilbert curve, so a row's new shard is not known in advance.
    """
    text_bytes = text_or_empty().cast("binary")
    metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        "lang",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(
        materialize(metadata), ("source", "lang", "size"), SHARDS, "size"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def train_and_grade(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a quality model on the labelled documents and use it to grade all documents."""
    return grade_documents(docs, train_quality_model(docs, grades_from_labels(labels)))


def standard_mix(docs: DataFrame) -> DataFrame:
    """Resample to 150% of the word count, with at most two copies of each document.

    Short documents are slightly downweighted.
    """
    weights = cyclic_weights(docs, SOURCE_WEIGHTS)
    return mix_sources(docs, weights, budget=1.5, most_copies=2, length_bias=0.1)


def piece_digests() -> list[Column]:
    """Return columns for the token count and the digests of `token_ids` and `decoded`."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    ]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    add_package_to_worker_path(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)
