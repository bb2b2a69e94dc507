"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source with a target of 1.4 times its word count contributes every document once, plus a sample
for the remaining 0.4. Documents are ranked by their random odds divided by their inclusion odds,
and selected in that order until the sample reaches its target word count. Unlike Bernoulli
sampling, this meets the target to within half a document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from ebbwatch.functions.joins import skew_aware_join
from ebbwatch.llm.columns import pack_columns, text_or_empty, word_count
from ebbwatch.operators.ordering import with_position
from ebbwatch.sources.scratch import materialize

OUTPUT_COLUMNS = ("size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    most_copies: int = 2,
    length_bias: float = 0.0,
    seed: int = 0,
) -> DataFrame:
    """Add `size` (word count), `source_size`, `target` and `copies` columns to each document.

    A total of `budget` times the corpus word count is allocated in proportion to the `weight` of
    each `source` in `weights`. Targets are capped at `most_copies` times the source size, and the
    excess is redistributed to the other sources. Within a source, the probability of an extra copy
    scales with document size raised to `length_bias`. The random draw depends only on `seed`,
    `doc_id` and the text, so reruns are deterministic.

    Null sources form their own group, and a source without a positive weight gets no copies. Null,
    empty or blank texts have size 0 and no copies; long texts are counted in full. Rows with the
    same id and text share one draw, and ties are selected or skipped together. Empty input gives an
    empty result. Other columns pass through unless their name matches an output column.
    """
    if budget < 0 or most_copies < 1:
        raise ValueError(
            "the budget must not be negative, and at least one copy must be allowed"
        )
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", text_or_empty()), 12)
    packed_df = pack_columns(
        docs,
        OUTPUT_COLUMNS,
        group=_source_key(),
        size=word_count(),
        draw=(hash_bits + 0.5) / 2**52,
    )
    length_weight = F.pow(greatest("size", lit(1)), length_bias)

    # Make all sampling decisions on this narrow projection to avoid shuffling the text.
    doc_stats_df = materialize(packed_df.drop("row"))
    sources_df = doc_stats_df.groupBy("group").agg(
        count("*").alias("documents"),
        F.sum("size").alias("source_size"),
        # Integer sums are order-independent, which keeps reruns deterministic.
        F.sum(ceil(col("size") * length_weight)).alias("appeal"),
    )
    weights = weights.groupBy(_source_key().alias("group")).agg(
        F.max("weight").alias("weight")
    )
    sources_df = materialize(sources_df.join(weights, "group", "left"))
    sources_df = materialize(_with_targets(sources_df, budget, most_copies))

    # A probability capped at 1 gives infinite odds and rank 0, so that copy is also guaranteed.
    inclusion_prob = least(try_divide(col("rest") * length_weight, "appeal"), lit(1.0))
    draw_term = col("draw") * (1 - inclusion_prob)
    prob_term = (1 - col("draw")) * inclusion_prob
    # Map the odds ratio q to q / (1 + q), which preserves the order and lies in [0, 1].
    rank = (draw_term / (draw_term + prob_term)).alias("rank")

    ranked_df = skew_aware_join(doc_stats_df, sources_df, ["group"], "inner").select(
        "*", rank
    )
    cutoffs_df = materialize(
        sources_df.join(_sampling_cutoffs(ranked_df), "group", "left")
    )
    is_sampled = coalesce(rank <= col("cutoff"), lit(False))
    copies = when(col("size") > 0, col("certain") + is_sampled.cast("int")).otherwise(0)
    mixed_df = skew_aware_join(
        packed_df, cutoffs_df, ["group"], "inner", keyed_like=doc_stats_df
    )
    return mixed_df.withColumn("copies", copies).select("row.*", *OUTPUT_COLUMNS)


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a zero-based `copy` index."""
    copy_indices = sequence(lit(0), col("copies") - 1)
    return mixed_df.filter(col("copies") > 0).withColumn("copy", explode(copy_indices))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from `cycle` round-robin to sources in code point order, nulls last."""
    sources_df = with_position(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight = lit([float(w) for w in cycle])[
        ((col("position") - 1) % len(cycle)).cast("int")
    ]
    return sources_df.select("source", weight.alias("weight"))


def _source_key() -> Column:
    """Return a null-safe join key for `source`."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _with_targets(sources_df: DataFrame, budget: float, most_copies: int) -> DataFrame:
    """Add `target` and split it into full copies (`certain`) and remaining words (`rest`).

    Uses water-filling: the words per unit of weight increase until no more sources reach their cap.
    Each iteration runs one aggregation over the sources.
    """
    weight = greatest(col("weight").cast("decimal(30,12)"), lit(0))
    cap = col("source_size") * most_copies
    level, prev_level = 0.0, -1.0
    while level > prev_level:
        is_capped = weight * level >= cap
        remaining = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources_df.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        level, prev_level = max(level, next_level or 0.0), level

    target = least(weight * level, cap).cast("double")
    full_copies = coalesce(floor(try_divide(target, "source_size")), lit(0)).cast("int")
    remainder = target - full_copies * col("source_size")
    return sources_df.withColumns(
        {"target": target, "certain": full_copies, "rest": remainder}
    )


def _sampling_cutoffs(ranked_df: DataFrame) -> DataFrame:
    """Return each source's highest sampled rank: the last whose middle word falls within `rest`.

    To avoid sorting a whole source, its n ranks are bucketed into about sqrt(n) bins. A cumulative
    sum over the bins finds the one containing the cutoff, and only that bin is sorted.
    """
    size = col("size")
    cum_size = col("reached")
    remainder = col("rest")
    num_bins = ceil(sqrt("documents"))
    binned_df = ranked_df.filter((size > 0) & (remainder > 0)).withColumn(
        "bin", floor(col("rank") * num_bins)
    )
    window = Window.partitionBy("group").orderBy("bin")
    cutoff_bins_df = materialize(
        binned_df.groupBy("group", "rest", "bin")
        .agg(F.sum(size).alias("size"), F.max("rank").alias("top"))
        .withColumns(
            {"reached": F.sum(size).over(window), "below": lag("top").over(window)}
        )
        .filter((cum_size - size < remainder) & (remainder <= cum_size))
        .select("group", "bin", "below", (remainder - cum_size + size).alias("missing"))
    )
    return (
        skew_aware_join(binned_df, cutoff_bins_df, ["group", "bin"], "inner")
        .groupBy("group", "below", "missing", "rank")
        .agg(F.sum(size).alias("size"))
        .withColumn(
            "reached", F.sum(size).over(Window.partitionBy("group").orderBy("rank"))
        )
        .withColumn("drawn", when(cum_size - size / 2 <= col("missing"), col("rank")))
        .groupBy("group")
        .agg(F.max(coalesce("drawn", "below")).alias("cutoff"))
    )
