"""Temperature-based source mixing, using only DataFrame operations.

A source with share ``p`` of all tokens gets a weight proportional to ``p ** exponent``. An exponent
of 1 keeps the original distribution, and 0 weights all sources equally. Each source is then read in
epochs until its token quota is reached, with a new permutation of the source's document blocks in
each epoch.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doclake.llm.frames import store

# Each Spark job evaluates all midpoints of eight bisection steps, so three jobs give 24-bit precision.
_HALVINGS_PER_JOB = 8
_BISECTION_JOBS = 3

_ADDED_COLUMNS = ("epoch", "block", "token_offset", "position", "weight", "exponent")


@dataclass(frozen=True)
class MixTarget:
    """Limits for a mix: weights are flattened until ``entropy`` or ``max_repeats`` is reached.

    ``entropy`` is the entropy of the weights as a fraction of the maximum, from 0 to 1.
    ``max_repeats`` is the maximum number of epochs per source. ``token_budget`` is the size of the
    mix; it defaults to the corpus size and is capped at ``max_repeats`` times the corpus size.
    """

    entropy: float = 0.999
    max_repeats: float = 1.3
    token_budget: int | None = None

    def __post_init__(self) -> None:
        if (
            not 0 <= self.entropy <= 1
            or self.max_repeats <= 0
            or (self.token_budget or 0) < 0
        ):
            raise ValueError(f"not a possible target: {self}")

    def budget(self, corpus_tokens: int) -> float:
        """Return the number of tokens to sample from a corpus of this size."""
        requested = corpus_tokens if self.token_budget is None else self.token_budget
        return min(requested, self.max_repeats * corpus_tokens)


def word_count(text: str = "text") -> Column:
    """Count words split on ASCII whitespace, as a tokenizer-free token count. Null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    token_count: Column,
    target: MixTarget = MixTarget(),
    block_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Sample documents so that each ``source`` supplies its weighted share of the token budget.

    Returns one row per sample: the document's columns, the ``epoch`` and ``block`` it was sampled
    in, the ``token_offset`` in its source's stream, and the source's ``weight`` and ``exponent``.
    Sorting by ``position`` (0 to 1) interleaves the sources evenly. A source exceeds its quota by
    less than one document.

    A null source is treated like any other source. Documents with a null or non-positive
    ``token_count`` are never sampled. Rows with a null or duplicate ``doc_id`` are sampled as
    separate documents.

    Documents are shuffled once, in blocks of about ``block_size``, to avoid skew from a hot source.
    """
    max_source_docs = docs.groupBy("source").count().agg(F.max("count")).first()[0] or 1
    n_blocks = math.ceil(max_source_docs / block_size)
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        # Wrap the join key in a struct to make the join null-safe.
        F.struct("source").alias("source"),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("tokens"),
    ).withColumn("lot", F.xxhash64(F.lit(seed), "row.doc_id", "tokens"))
    keyed_docs = keyed_docs.withColumn("block", F.pmod("lot", F.lit(n_blocks)))

    token_sum = F.sum("tokens").alias("tokens")
    blocks = store(
        keyed_docs.groupBy("source", "block").agg(token_sum).filter("tokens > 0")
    )
    weights = compute_source_weights(
        store(blocks.groupBy("source").agg(token_sum)), target
    )
    schedule = store(_permute_blocks(blocks, store(weights), n_blocks, seed))

    offset_in_block = _sum_preceding_tokens(
        ["source", "block", "epoch"], F.xxhash64("lot", "epoch")
    )
    sampled_docs = (
        keyed_docs.join(schedule, ["source", "block"])
        .withColumn(
            "token_offset",
            F.when(F.col("tokens") > 0, F.col("block_offset") + offset_in_block),
        )
        .filter("token_offset < quota")
        .withColumn("position", F.col("token_offset") / F.col("quota"))
    )
    doc_columns = (
        F.col("row")[name].alias(name) for name in docs.drop(*_ADDED_COLUMNS).columns
    )
    return sampled_docs.select(*doc_columns, *_ADDED_COLUMNS)


def compute_source_weights(sources: DataFrame, target: MixTarget) -> DataFrame:
    """Add ``exponent``, ``weight`` and a token ``quota`` to per-source ``tokens`` totals."""
    n_sources, corpus_tokens = sources.agg(
        F.count("*"), F.coalesce(F.sum("tokens"), F.lit(1))
    ).first()
    share = F.col("tokens") / corpus_tokens
    budget = target.budget(corpus_tokens)
    shares = sources.select(share.alias("share"))
    exponent, normalizer = (
        _bisect_exponent(shares, target, budget / corpus_tokens)
        if n_sources > 1
        else (1.0, 1.0)
    )
    weight = F.pow(share, exponent) / normalizer
    quota = F.round(weight * budget).cast("long")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def _bisect_exponent(
    shares: DataFrame, target: MixTarget, mean_epochs: float
) -> tuple[float, float]:
    """Return the lowest exponent that satisfies the target, and the sum of ``share ** exponent``.

    Entropy and repetition both decrease as the exponent increases. Falls back to 1 if no exponent
    satisfies the target. Sources stay on the executors because there may be one per website.
    """
    low, high, steps = 0.0, 1.0, 2**_HALVINGS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        candidates = (
            shares.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps))))
            .withColumn("exponent", low + F.col("step") * ((high - low) / steps))
            .withColumn("raised", F.pow("share", "exponent"))
            .groupBy("exponent")
            .agg(
                F.expr("sum(raised) AS total"),
                F.expr(
                    "ln(sum(raised)) - sum(raised * ln(raised)) / sum(raised) AS entropy"
                ),
                F.expr("ln(count(*)) AS highest_entropy"),
                F.expr("max(raised / share) / sum(raised) AS highest_boost"),
            )
            .collect()
        )
        feasible = (
            (candidate.exponent, candidate.total)
            for candidate in candidates
            if candidate.exponent == high
            or (
                candidate.entropy <= target.entropy * candidate.highest_entropy
                and candidate.highest_boost * mean_epochs <= target.max_repeats
            )
        )
        exponent, normalizer = min(feasible)
        if exponent == 0:
            break
        low, high = exponent - (high - low) / steps, exponent
    return exponent, normalizer


def _permute_blocks(
    blocks: DataFrame, weights: DataFrame, n_blocks: int, seed: int
) -> DataFrame:
    """Return one row per block and epoch that starts within the quota, with its ``block_offset``.

    The running total is computed in two levels, within and across bands of the permutation, so no
    window partition holds much more than the square root of a source's block count.
    """
    epoch_keys = ["source", "epoch"]
    epoch_blocks = (
        blocks.join(weights.withColumnRenamed("tokens", "epoch_tokens"), "source")
        .withColumn(
            "epoch", F.expr("explode(sequence(0L, (quota - 1) DIV epoch_tokens))")
        )
        .withColumn("turn", F.xxhash64(F.lit(seed), *epoch_keys, "block"))
        .withColumn("band", F.pmod("turn", F.lit(math.isqrt(n_blocks))))
    )
    band_offsets = (
        epoch_blocks.groupBy(*epoch_keys, "band")
        .agg(F.sum("tokens").alias("tokens"))
        .select(
            *epoch_keys,
            "band",
            _sum_preceding_tokens(epoch_keys, "band").alias("band_offset"),
        )
    )
    offset_in_band = _sum_preceding_tokens([*epoch_keys, "band"], "turn", "block")
    return (
        epoch_blocks.join(band_offsets, [*epoch_keys, "band"])
        .withColumn(
            "block_offset",
            F.expr("epoch * epoch_tokens + band_offset") + offset_in_band,
        )
        .filter("block_offset BETWEEN 0 AND quota - 1")
        .select(*epoch_keys, "block", "block_offset", "quota", "weight", "exponent")
    )


def _sum_preceding_tokens(partition_by: list[str], *order_by: str | Column) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("tokens").over(window) - F.col("tokens")
