"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

A source whose target is 2.3 times its size contributes two guaranteed copies of every document,
plus a sample for the remaining 0.3. Each document has its own inclusion probability for that
sample. Documents are ranked by random odds divided by their inclusion odds, and a fixed number of
the lowest-ranked are selected.

Sampling is stratified by source and length band, so fixing the document count also closely fixes
the word count. Each document is compared with its stratum's cutoff rank, so texts are shuffled only
if there are too many sources to broadcast.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.llm.expressions import words
from retailcast.llm.frames import (
    null_safe_join,
    stash_input_columns,
    materialize,
    restore_input_columns,
)
from retailcast.operators.ranking import with_global_rank, with_running_count
from retailcast.runtime import broadcast_if_small

# Adds a ``weight`` column to a table with one row per ``source``.
SourceWeightFn = Callable[[DataFrame], DataFrame]

_STRATUM_KEYS = ("source", "band")
_BANDS_PER_DOUBLING = 4
# The word count at which a document's default preference is 0.5.
_TYPICAL_SIZE = 200
# Preferences are summed as integer thousandths so that sums do not depend on row order.
_PREFERENCE_STEPS = 1000


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> SourceWeightFn:
    """Return a function that looks up each source in ``weights``, falling back to ``default``."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("Weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(default)))

    return add_weights


def cycling_weights(weights: Sequence[float]) -> SourceWeightFn:
    """Return a function that assigns ``weights`` to sources round-robin.

    Sources are sorted by code point, nulls last.
    """

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_global_rank(sources, [F.col("source").asc_nulls_last()], "rank")
        weight = F.lit([float(w) for w in weights])[(F.col("rank") - 1) % len(weights)]
        return ranked.withColumn("weight", weight).drop("rank")

    return add_weights


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap."""
    cap = F.col("source_size") * max_copies
    weight = F.col("weight").cast("double")
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= cap
        remaining = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            remaining.alias("left"),
            F.sum(F.when(~is_capped, weight.cast("decimal(30, 12)")))
            .cast("double")
            .alias("weight"),
        ).first()
        if totals.n_full == n_capped or not totals.weight:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = max(words_per_weight, totals.left / totals.weight)
        n_capped = totals.n_full


def _inclusion_probability(preference: Column) -> Column:
    """Return the extra-copy probability, whose size-weighted mean is the source's ``fraction``."""
    fraction = F.col("fraction")
    centered_preference = (preference - F.col("mean_preference")) / _PREFERENCE_STEPS
    return fraction + fraction * (1 - fraction) * centered_preference


def _sample_sizes(bands: Column) -> Column:
    """Round each band's expected sample size, carrying the error in words to the next band."""

    def round_with_carry(acc: Column, band: Column) -> Column:
        expected = band.n_documents * _inclusion_probability(
            band.preference / band.n_documents
        )
        mean_size = F.try_divide(
            band.n_words
            * _inclusion_probability(F.try_divide(band.word_preference, band.n_words)),
            expected,
        )
        adjusted = expected + F.coalesce(F.try_divide(acc.owed, mean_size), F.lit(0.0))
        n_drawn = F.least(
            F.greatest(F.round(adjusted), F.lit(0.0)), band.n_documents
        ).cast("long")
        carry = acc.owed + F.coalesce((expected - n_drawn) * mean_size, F.lit(0.0))
        sample_size = F.struct(band.band.alias("band"), n_drawn.alias("n_drawn"))
        return F.struct(
            carry.alias("owed"),
            F.concat(acc.sizes, F.array(sample_size)).alias("sizes"),
        )

    initial = F.struct(F.lit(0.0), F.array()).cast(
        "struct<owed: double, sizes: array<struct<band: long, n_drawn: long>>>"
    )
    return F.aggregate(F.sort_array(bands, asc=False), initial, round_with_carry).sizes


def _build_sampling_plan(
    doc_sizes: DataFrame, weight_fn: SourceWeightFn, share: float, max_copies: int
) -> DataFrame:
    """Return the target, guaranteed copy count and sample size for each source and band."""
    band_totals = doc_sizes.groupBy(*_STRATUM_KEYS).agg(
        F.count("*").alias("n_documents"),
        F.sum("size").alias("n_words"),
        F.sum("preference").alias("preference"),
        F.sum(F.col("size") * F.col("preference")).alias("word_preference"),
    )
    mean_preference = F.try_divide(F.sum("word_preference"), F.sum("n_words"))
    sources = band_totals.groupBy("source").agg(
        F.sum("n_words").alias("source_size"),
        F.coalesce(mean_preference, F.lit(0.0)).alias("mean_preference"),
        F.collect_list(F.struct(*band_totals.drop("source").columns)).alias("bands"),
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return (
        _with_targets(
            materialize(weight_fn(sources), "source-weights"), share, max_copies
        )
        .withColumns({"certain": F.floor(rate), "fraction": rate - F.floor(rate)})
        .select("*", F.inline(_sample_sizes(F.col("bands"))))
        .drop("bands", "weight")
    )


def _pareto_rank() -> Column:
    """Return the ratio of random odds to inclusion odds, with the random draw as a tiebreaker."""
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    inclusion = _inclusion_probability(F.col("preference"))
    odds_ratio = F.try_divide(uniform * (1 - inclusion), (1 - uniform) * inclusion)
    return F.struct(odds_ratio.alias("odds_ratio"), F.col("draw"))


def _cutoff_ranks(ranked: DataFrame) -> DataFrame:
    """Return the highest sampled rank per stratum. Large strata are ranked across partitions."""
    rank_counts = ranked.groupBy(*_STRATUM_KEYS, "n_drawn", "rank").agg(
        F.count("*").alias("n_tied")
    )
    return (
        with_running_count(rank_counts, _STRATUM_KEYS, [F.col("rank")], F.col("n_tied"))
        .filter(F.col("n_before") + F.col("n_tied") / 2 <= F.col("n_drawn"))
        .groupBy(*_STRATUM_KEYS)
        .agg(F.max("rank").alias("last_rank"))
    )


def mix_sources(
    docs: DataFrame,
    weight_fn: SourceWeightFn,
    share: float = 1.0,
    max_copies: int = 3,
    preference: str | None = None,
    seed: int = 42,
) -> DataFrame:
    """Compute each document's copy count for a mix of ``share`` times the corpus word count.

    Words are allocated to sources in proportion to their weights, capped at ``max_copies`` times
    the source size; any excess is redistributed to the others. Within a source, extra copies are
    biased towards documents with a high score (0 to 1) in the ``preference`` column. If no column
    is given, or the score is null, they are biased towards longer documents.

    Adds ``size`` (word count), ``source_size``, ``target`` (the source's word budget),
    ``inclusion`` (extra-copy probability), ``n_copies`` and ``taken`` (words in those copies).

    The result depends only on ``seed``, ``doc_id``, ``source`` and ``text``. Null sources are
    treated as one source, and a null id is sampled like any other. A null or empty text has size 0.
    Documents are never truncated, so a source may miss its target by part of its longest document.
    Identical rows have the same rank and are sampled together.
    """
    raw_preference = F.lit(None) if preference is None else F.col(preference)
    size = F.col("size")
    default_preference = size / (size + _TYPICAL_SIZE)
    clamped = F.least(
        F.greatest(F.coalesce("given", default_preference), F.lit(0.0)), F.lit(1.0)
    )
    work_df = stash_input_columns(
        docs,
        source=F.col("source"),
        size=F.size(words("text")).cast("long"),
        given=F.nanvl(raw_preference.cast("double"), F.lit(None)),
        draw=F.xxhash64(F.lit(seed), "doc_id", "text"),
    ).withColumns(
        {
            "band": F.floor(F.log2(size + 1) * _BANDS_PER_DOUBLING),
            "preference": F.round(clamped * _PREFERENCE_STEPS).cast("long"),
        }
    )
    doc_sizes = materialize(
        work_df.select(*_STRATUM_KEYS, "size", "preference", "draw"), "document-sizes"
    )
    plan = materialize(
        _build_sampling_plan(doc_sizes, weight_fn, share, max_copies), "mix-plan"
    )
    n_strata = plan.count()

    sampled_strata = broadcast_if_small(plan.filter(F.col("n_drawn") > 0), n_strata)
    ranked = null_safe_join(
        doc_sizes, sampled_strata, _STRATUM_KEYS, "inner"
    ).withColumn("rank", _pareto_rank())
    plan_with_cutoffs = materialize(
        null_safe_join(plan, _cutoff_ranks(ranked), _STRATUM_KEYS), "mix-ranks"
    )

    is_sampled = F.coalesce(_pareto_rank() <= F.col("last_rank"), F.lit(False))
    n_copies = F.col("certain") + is_sampled.cast("long")
    return restore_input_columns(
        null_safe_join(
            work_df, broadcast_if_small(plan_with_cutoffs, n_strata), _STRATUM_KEYS
        ),
        docs,
        size=size,
        source_size=F.col("source_size"),
        target=F.col("target"),
        inclusion=_inclusion_probability(F.col("preference")),
        n_copies=n_copies,
        taken=n_copies * size,
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each ``mix_sources`` output row ``n_copies`` times, numbered by ``copy_no``."""
    return mixed.withColumn(
        "copy_no",
        F.explode(F.when(F.col("n_copies") > 0, F.sequence(F.lit(1), "n_copies"))),
    )
