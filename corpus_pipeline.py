"""Convert raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. All
but the last return the columns of `documents`. To run the full pipeline and write the tokens:

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from ebbwatch.llm import queries
from ebbwatch.llm.columns import quoted
from ebbwatch.llm.mixing import explode_copies
from ebbwatch.llm.pieces import round_trip
from ebbwatch.llm.simhash import drop_near_duplicates
from ebbwatch.llm.suffix_dedup import remove_repeated_bytes
from ebbwatch.session import build_session
from ebbwatch.sources.scratch import materialize

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "source")


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic and low-quality documents using a classifier trained on the `labels` table.

    Null and blank texts are also dropped. Duplicate rows are kept or dropped together. If there are
    no labels, every document with non-blank text is kept.
    """
    labels = queries.read_table(spark, sf_dir, "labels")
    return _restore_columns(
        queries.train_and_grade(_pack_passthrough_columns(docs), labels).filter("keep"),
        docs,
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group.

    Identical rows are deduplicated too. Null and blank texts form a single group.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte substring from the texts, respecting character boundaries.

    Modified documents get an updated `n_chars` and are dropped if no text remains. All other rows,
    including those with null or empty text, are unchanged.
    """
    packed = _pack_passthrough_columns(docs)
    deduplicated = remove_repeated_bytes(
        packed, queries.REPEATED_BYTES, whole_characters=True
    )
    is_unchanged = col("n_removed") == 0
    text = when(is_unchanged, col("text")).otherwise(col("kept_bytes").cast("string"))
    retained = deduplicated.filter(
        is_unchanged | (col("n_removed") < col("n_bytes"))
    ).withColumn("text", text)
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("others.n_chars")).otherwise(length("text"))
        retained = retained.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _restore_columns(retained, docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix, emitting zero, one or two copies of each document.

    A null source is treated like any other source. Documents with no words are dropped.
    """
    return _restore_columns(
        explode_copies(queries.standard_mix(_pack_passthrough_columns(docs))), docs
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each input row into `token_ids` with digests. Null text produces no tokens.

    `is_lossless` indicates whether the token IDs decode to exactly the original text.
    """
    encoded = round_trip(docs, queries.tokenizer_path(queries.PIECE_MODEL))
    is_lossless = (col("decoded") == coalesce("text", lit(""))).alias("is_lossless")
    return encoded.select(
        "doc_id", *queries.piece_digests(), "source", "token_ids", is_lossless
    )


STAGES = [
    ("quality_classifier", keep_clean),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents` in order, materializing each intermediate result.

    Every stage processes texts of any length without truncation and accepts empty input. Extra
    columns of any name pass through unchanged until the final stage drops them.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    for _, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Pack passthrough columns into the `others` struct so operators cannot overwrite them."""
    passthrough_columns = [
        quoted(name) for name in docs.columns if name not in _OPERATOR_INPUT_COLUMNS
    ]
    return docs.select(
        *_OPERATOR_INPUT_COLUMNS,
        struct(*passthrough_columns or ["doc_id"]).alias("others")
    )


def _restore_columns(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """Unpack the passthrough columns and select the columns of `docs` in their original order."""
    unpacked_columns = {name: col("others")[name].alias(name) for name in docs.columns}
    return packed.select(
        *(
            name if name in _OPERATOR_INPUT_COLUMNS else unpacked_columns[name]
            for name in unpacked_columns
        )
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus of documents into training tokens."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
