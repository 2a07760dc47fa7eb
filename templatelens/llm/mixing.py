"""Mix sources to target weights by systematic sampling.

All documents in a source have the same sampling rate: the source's target divided by its size.
The rates are summed cumulatively from a random offset, and a document is sampled once for each
integer boundary that its interval crosses. Documents are sorted by size, so a source's sampled
word count differs from its target by less than its longest document. Only ids and sizes are
shuffled, and a source of any size is distributed across the cluster.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from templatelens.llm.frames import row_key, replicate_rows, with_prefix_sum
from templatelens.llm.tasks import text_or_empty
from templatelens.operators.joins import Lookup
from templatelens.session import stage

# Fixed-point scale for sampling rates, so that sums do not depend on summation order.
_WEIGHT_SCALE = 10**12


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling limits for a training mix.

    ``weights`` is either a mapping from source to weight, where ``None`` is the null source and
    omitted sources get zero, or a sequence assigned round-robin to the sources in code point order,
    null last. The total target is ``budget`` times the corpus word count. Each source is capped at
    ``max_repeats`` times its own word count, and the excess is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 2
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "a mixture needs weights, and nothing in it may be negative"
            )


def plan_mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` in words, sampled ``copies`` and words ``taken``.

    ``source_size`` and ``target`` are the actual and target word counts of the row's ``source``.
    Null text counts as zero words, a null source is treated as its own source, and a source with
    no words contributes nothing. Duplicate rows and null ids get no special handling. The result
    depends only on the rows and the config, not on row order or partitioning. Texts are never
    truncated, and empty input returns an empty result.
    """
    return _sample_documents(docs, config).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Replicate each row of ``docs`` by its :func:`plan_mix` copy count, keeping all columns."""
    plan = stage(_sample_documents(docs, config, row_key()).select("row_key", "copies"))
    return replicate_rows(docs, plan, plan)


def _sample_documents(
    docs: DataFrame, config: MixtureConfig, *extra_cols: Column
) -> DataFrame:
    doc_sizes = stage(
        docs.select(
            # Non-null key that preserves source order and sorts the null source last.
            F.expr("coalesce(concat('+', source), '~') AS stratum"),
            F.regexp_count(text_or_empty("text"), F.lit(r"[^ \t-\r]+"))
            .cast("long")
            .alias("size"),
            F.xxhash64(F.lit(config.seed), "doc_id").alias("lot"),
            "doc_id",
            "source",
            *extra_cols,
        )
    )
    sources = stage(
        doc_sizes.groupBy("stratum", "source").agg(F.sum("size").alias("source_size"))
    )
    targets = _with_targets(
        stage(_with_weights(sources, config.weights)), config
    ).selectExpr(
        "stratum",
        "source_size",
        "target",
        f"CAST(coalesce(try_divide(target, source_size), 0) * {_WEIGHT_SCALE} AS DECIMAL(18, 0)) AS due",
    )
    prefix_sums = with_prefix_sum(
        Lookup(targets, ["stratum"]).join(doc_sizes, spread_by="lot"),
        "due",
        order=doc_sizes.columns[1:],
        group=["stratum"],
    )
    start_expr = (
        f"pmod(xxhash64({config.seed}, stratum), {_WEIGHT_SCALE}) + total_before"
    )
    copies_expr = (
        f"({start_expr} + due) DIV {_WEIGHT_SCALE} - ({start_expr}) DIV {_WEIGHT_SCALE}"
    )
    return prefix_sums.withColumn("copies", F.expr(copies_expr))


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            weight_rows, "name string, weight double"
        )
        return sources.join(weights_df, F.expr("source <=> name"), "left").fillna(
            {"weight": 0.0}
        )
    ranked = with_prefix_sum(sources.withColumn("one", F.lit(1)), "one", ["stratum"])
    weight_index = (F.col("total_before") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
    )


def _with_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    The words per unit of weight are increased until no additional source reaches its cap.
    """
    max_words = F.col("source_size") * config.max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_words
        total_words, capped_words, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(28, 14)"))).cast(
                "double"
            ),
        ).first()
        next_words_per_weight = (
            (total_words * config.budget - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, max_words)
            )
        words_per_weight = next_words_per_weight
