"""Mixing sources by temperature, with built-in functions only.

A source with the share p of all tokens gets a weight in proportion to p ** exponent. An exponent
of 1 keeps the shares, and 0 makes all sources equal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from gustline.llm.frames import WORD_PATTERN, pack_row, with_prefix_sum
from gustline.operators.joins import join_lookup
from gustline.session import materialize

MIX_COLUMNS = ("n_tokens", "epoch", "position", "source_weight", "exponent")

# One pass over the sources tries every midpoint that the next six halvings can reach.
_BISECTIONS_PER_PASS = 6
_BISECTION_PASSES = 4


@dataclass(frozen=True)
class MixTarget:
    """What a mix has to meet.

    ``entropy`` is that of the weights, as a share of the entropy of equal weights. The shares are
    flattened just enough to reach it, but never so far that a source would be read more than
    ``max_epochs`` times. With an entropy of 1, the repetition limit decides alone. The budget is
    ``tokens`` or, without that, ``corpus_share`` of the tokens that there are.
    """

    entropy: float = 0.98
    max_epochs: float = 4.0
    tokens: int | None = None
    corpus_share: float = 0.8

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1:
            raise ValueError("entropy must lie between 0 and 1")
        if self.max_epochs <= 0 or self.budget(1) <= 0:
            raise ValueError("the budget and max_epochs must be positive")

    def budget(self, corpus_tokens: int) -> float:
        return float(
            self.corpus_share * corpus_tokens if self.tokens is None else self.tokens
        )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    block_docs: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Draw a training mix: one row for each time that a document is to be read.

    Each ``source`` is dealt into blocks of about ``block_docs`` documents. Every ``epoch`` reads
    its blocks in a new order, until the source's part of the budget is spent, which it is to
    within half a document. So no document is read again before all of its source were read.
    Sorting by ``position``, from 0 to 1, interleaves the sources at their weights. The result has
    ``MIX_COLUMNS`` and does not depend on how the input is partitioned.

    ``tokens`` counts a row's tokens; by default they are the words of ``text``. Rows with none,
    as with a null or empty text, are never drawn, and a table without tokens gives no rows. Null
    is a source like any other, and a repeated row is one more document.
    """
    if tokens is None:
        tokens = regexp_count("text", lit(WORD_PATTERN))
    # Inside a struct, a null source joins with itself.
    rows = docs.select(
        pack_row(docs, MIX_COLUMNS),
        struct("source").alias("source"),
        greatest(tokens.cast("long"), lit(0)).alias("n_tokens"),
        xxhash64(lit(seed), "doc_id", "text").alias("lot"),
    )
    sizes = rows.groupBy("source").agg(ceil(count("*") / block_docs).alias("n_blocks"))
    dealt = join_lookup(rows, materialize(sizes), "source", spread_by="lot")
    dealt = dealt.withColumn("block", pmod("lot", "n_blocks"))
    blocks = materialize(
        dealt.groupBy("source", "block").agg(F.sum("n_tokens").alias("tokens"))
    )
    weights = compute_source_weights(blocks, target)

    so_far = Window.partitionBy("source", "block").orderBy("lot", "n_tokens")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        dealt.withColumn("middle", F.sum("n_tokens").over(so_far) - col("n_tokens") / 2)
        .join(
            materialize(_build_block_schedule(blocks, weights, seed)),
            ["source", "block"],
        )
        .withColumn("position", expr("(tokens_before + middle) / budget"))
        .filter("position < 1 AND n_tokens > 0")
        .select("row.*", *MIX_COLUMNS)
    )


def compute_source_weights(
    counts: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """From rows of ``source`` and ``tokens``: each source's weight and ``budget`` of tokens.

    Raises if the budget is so large that even the natural shares break the repetition limit.
    """
    sources = materialize(
        counts.groupBy("source")
        .agg(F.sum("tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    budget = target.budget(total)
    if total and budget > target.max_epochs * total:
        raise ValueError(
            f"{budget:.0f} tokens take more than {target.max_epochs} epochs"
        )
    exponent, norm = _bisect_exponent(sources, target, budget) if total else (1.0, 1.0)
    weight = F.pow("tokens", exponent) / norm
    return sources.select(
        "source",
        col("tokens").alias("source_tokens"),
        weight.alias("source_weight"),
        (weight * budget).alias("budget"),
        lit(exponent).alias("exponent"),
    )


def _bisect_exponent(
    sources: DataFrame, target: MixTarget, budget: float
) -> tuple[float, float]:
    """The least exponent that is not too flat, and the sum of ``tokens ** exponent`` there.

    Both the entropy and the epochs of the smallest source fall as the exponent rises.
    """
    steps = 2**_BISECTIONS_PER_PASS
    low, width = 0.0, 1.0
    for _ in range(_BISECTION_PASSES):
        width /= steps
        trials = (
            sources.selectExpr("tokens", f"explode(sequence(1, {steps})) AS step")
            .withColumn("exponent", low + col("step") * width)
            .withColumn("mass", F.pow("tokens", "exponent"))
            .groupBy("exponent")
            .agg(
                expr("sum(mass) AS norm"),
                expr("ln(sum(mass)) - sum(mass * ln(mass)) / sum(mass) AS entropy"),
                expr("ln(count(*)) AS even_entropy"),
                expr("max(mass / tokens) / sum(mass) AS epochs_per_token"),
            )
        )
        *inner, upper = sorted(trials.collect())
        fitting = (
            trial
            for trial in inner
            if trial.entropy <= target.entropy * trial.even_entropy + 1e-12
            and trial.epochs_per_token * budget <= target.max_epochs
        )
        chosen = next(fitting, upper)
        low = chosen.exponent - width
    return chosen.exponent, chosen.norm


def _build_block_schedule(
    blocks: DataFrame, weights: DataFrame, seed: int
) -> DataFrame:
    """Each reading of a block, with the tokens that its source has given before it."""
    readings = (
        join_lookup(blocks, weights, "source", spread_by="block")
        .withColumn("epoch", expr("explode(sequence(0, int(budget / source_tokens)))"))
        .withColumn("turn", xxhash64(lit(seed), "source", "epoch", "block"))
    )
    return (
        with_prefix_sum(
            readings, ["source", "epoch"], ["turn", "block"], "tokens", "in_epoch"
        )
        .withColumn("tokens_before", expr("epoch * source_tokens + in_epoch"))
        .filter("tokens_before < budget")
        .drop("tokens", "source_tokens", "turn", "in_epoch")
    )
