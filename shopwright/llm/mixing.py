"""Samples sources to target weights using hash thresholds, computed from histograms to avoid sorting documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwright.llm.corpus import pack_row, unpack_row, text_or_empty, extract_words
from shopwright.operators.joins import lookup_join
from shopwright.operators.ordered import number_rows
from shopwright.session import checkpoint, materialize

HASH_BITS = 60
BUCKET_BITS = 12


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, with sources in code point order and nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("unnamed", F.col("source").isNull())
    )
    ranked = number_rows(
        sources.withColumn("all", F.lit(0)), ["all"], ["unnamed", "source"], "rank"
    )
    weight = F.array(*(F.lit(float(value)) for value in cycle))[
        (F.col("rank") - 1) % len(cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size` in words, its `source_size` and, per budget, its source's `targets` and its `copies`.

    A budget is a fraction of the total word count, split across sources by `weights` (`source`, `weight`). Targets
    are capped at `max_epochs` times the source size, and the excess is redistributed. Each source contributes as many
    full epochs as fit its target, plus a partial epoch selected by a threshold on a hash of id and text. The result
    is deterministic, misses the target by at most half the size of the boundary document, and is a subset of the
    mixture for any larger budget.

    Null is treated as its own source. Sources with no weight or no words are not sampled. Rows with the same id and
    text are counted separately, but share a hash and are therefore sampled together.
    """
    sized_docs = docs.select(
        pack_row(docs),
        F.struct("source").alias("origin"),
        F.size(extract_words(text_or_empty())).cast("long").alias("size"),
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - HASH_BITS
        ).alias("hash"),
    )
    doc_sizes = checkpoint(sized_docs.drop("row"))
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.sum("weight").alias("weight")
    )
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
    )
    sources = checkpoint(sources.fillna({"weight": 0.0}))

    targets = F.array(
        *(_compute_source_target(sources, budget, max_epochs) for budget in budgets)
    )
    quotas = sources.select(
        "origin", "source_size", F.posexplode(targets).alias("budget", "target")
    )
    quotas = quotas.withColumn(
        "epochs", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    )
    remainders = quotas.selectExpr(
        "origin", "budget", "target - epochs * source_size AS wanted"
    )
    sampling_rule = F.struct(
        "budget", "target", "epochs", F.zeroifnull("threshold").alias("threshold")
    )
    sampling_plans = materialize(
        quotas.join(
            _find_sampling_thresholds(doc_sizes, remainders.where("wanted > 0")),
            ["origin", "budget"],
            "left",
        )
        .groupBy("origin", "source_size")
        .agg(F.sort_array(F.collect_list(sampling_rule)).alias("rules"))
    )
    return unpack_row(
        lookup_join(sized_docs, sampling_plans, "origin"),
        size=F.col("size"),
        source_size=F.col("source_size"),
        targets=F.col("rules.target"),
        copies=F.transform(
            "rules",
            lambda rule: (
                rule.epochs + (F.col("hash") < rule.threshold).cast("int")
            ).cast("int"),
        ),
    )


def sample_mixture(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of `docs` unchanged, each repeated by the number of copies that `mix_sources` assigns it."""
    mixed = mix_sources(
        docs.select(pack_row(docs), "doc_id", "text", "source"),
        weights,
        [budget],
        max_epochs,
        seed,
    )
    return unpack_row(
        mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")[0])))
    )


def _compute_source_target(
    sources: DataFrame, budget: float, max_epochs: int
) -> Column:
    """Compute source targets by water-filling: raise the words per unit of weight until no more sources are capped."""
    max_words = F.col("source_size") * max_epochs
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight > max_words
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return F.least(F.col("weight") * words_per_weight, max_words.cast("double"))
        words_per_weight = (budget * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _find_sampling_thresholds(doc_sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find, per source and budget, the hash `threshold` below which the total word count is closest to `wanted`.

    Each pass finds the bucket where the cumulative sum crosses the target, and the next pass refines only that bucket.
    """
    bucket_window = Window.partitionBy("origin", "parent").orderBy("bucket")
    crosses_target = (F.col("before") <= F.col("wanted")) & (
        F.col("wanted") < F.col("before") + F.col("words")
    )
    boundary_buckets = remainders.withColumn("parent", F.lit(0).cast("long"))
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucket = F.shiftright("hash", shift)
        histogram = (
            doc_sizes.groupBy("origin", bucket.alias("bucket"))
            .agg(
                F.sum("size").alias("words"),
                (F.min("hash") < F.max("hash")).alias("divisible"),
            )
            .withColumn("parent", F.shiftright("bucket", BUCKET_BITS))
            .withColumn("before", F.sum("words").over(bucket_window) - F.col("words"))
        )
        boundary_buckets = materialize(
            histogram.join(boundary_buckets, ["origin", "parent"])
            .where(crosses_target)
            .selectExpr(
                "origin",
                "budget",
                "wanted - before AS wanted",
                "bucket AS parent",
                "words",
                "divisible",
            )
        )
        if boundary_buckets.where("divisible").isEmpty():
            break
        boundary_buckets = boundary_buckets.drop("words", "divisible")
        boundary_docs = doc_sizes.withColumn("parent", bucket).join(
            boundary_buckets, ["origin", "parent"], "left_semi"
        )
        doc_sizes = checkpoint(boundary_docs.drop("parent"))
    rounded_bucket = F.col("parent") + (2 * F.col("wanted") > F.col("words")).cast(
        "long"
    )
    return boundary_buckets.select(
        "origin", "budget", F.shiftleft(rounded_bucket, shift).alias("threshold")
    )
