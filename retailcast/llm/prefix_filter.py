"""Prefix filtering for set similarity joins across components, with no false negatives.

With shingles in a global order, rarest first, the prefixes of two similar sets must overlap (Xiao
et al., 2008). Shingles that occur in only one component cannot link two, so they are dropped early.
Candidates are then pruned with short bitmaps that bound their overlap (Sandes et al., 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.llm.frames import null_safe_join, materialize

_BITMAP_WORDS = 8


def _bitmap_sketch() -> Column:
    """Aggregate shingles into a count ``n`` and a bitmap ``bits`` in which each toggles one bit."""
    word_index = F.pmod(F.shiftright("shingle", 6), F.lit(_BITMAP_WORDS))
    bit = F.expr("shiftleft(1L, int(shingle & 63))")
    words = (
        F.bit_xor(F.when(word_index == i, bit).otherwise(0))
        for i in range(_BITMAP_WORDS)
    )
    return F.struct(F.count("*").alias("n"), F.array(*words).alias("bits"))


def _overlap_upper_bound(left: Column, right: Column) -> Column:
    """Bound the overlap from two sketches: each differing bit implies a shingle in only one set."""
    xor_words = (left.bits[i].bitwiseXOR(right.bits[i]) for i in range(_BITMAP_WORDS))
    return F.shiftright(left.n + right.n - sum(map(F.bit_count, xor_words)), 1)


def _prefix_shingles(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's prefix shingles, with ``rest``, the shingle count from that position on."""
    exploded = sets.select(
        "node",
        "component",
        F.size("shingles").cast("long").alias("size"),
        F.hash("shingles").alias("version"),
        "shingles",
    ).withColumn("shingle", F.explode_outer("shingles"))
    cross_component_shingles = (
        exploded.groupBy("shingle")
        .agg(
            F.count("*").alias("n_sets"),
            (F.min("component") < F.max("component")).alias("wide"),
        )
        .filter("wide")
        .drop("wide")
    )
    prefix_length = (
        F.size("ordered") - F.ceil(F.col("size") * min_percent / 100).cast("int") + 1
    )
    return (
        null_safe_join(exploded, cross_component_shingles, ["shingle"], "inner")
        .groupBy("node", "version", "component", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("n_sets", "shingle"))).shingle.alias(
                "ordered"
            ),
            _bitmap_sketch().alias("summary"),
        )
        .select(
            "node",
            "component",
            "size",
            "summary",
            F.posexplode(F.slice("ordered", 1, F.greatest(prefix_length, F.lit(0)))),
        )
        .select(
            "node",
            "component",
            "size",
            F.col("col").alias("shingle"),
            (F.col("summary.n") - F.col("pos")).alias("rest"),
            "summary",
        )
    )


def find_cross_component_candidates(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return candidate pairs ``a``, ``b`` covering all similar nodes in different components.

    ``sets`` has columns ``node``, ``component`` and ``shingles``. Sets are similar if their Jaccard
    similarity is at least ``min_percent``. Candidates are unverified and may contain duplicates.
    """
    prefixes = materialize(_prefix_shingles(sets, min_percent), "leading-shingles")
    # The overlap must cover a larger share of the smaller set, so a shorter prefix is enough.
    short_prefixes = prefixes.filter(
        F.col("rest") * (100 + min_percent) >= F.col("size") * (2 * min_percent)
    ).toDF(
        "other",
        "other_component",
        "other_size",
        "shingle",
        "other_rest",
        "other_summary",
    )

    def meets_threshold(overlap: Column) -> Column:
        return (
            overlap * (100 + min_percent)
            >= (F.col("size") + F.col("other_size")) * min_percent
        )

    is_larger = F.col("size") >= F.col("other_size")
    can_be_similar = is_larger & meets_threshold(F.least("rest", "other_rest"))
    # Join against per-component bounds first to avoid a quadratic self-join in large components.
    component_bounds = short_prefixes.groupBy("shingle", "other_component").agg(
        F.min("other_size").alias("other_size"), F.max("other_rest").alias("other_rest")
    )
    component_matches = (
        null_safe_join(prefixes, component_bounds, ["shingle"], "inner")
        .filter((F.col("component") != F.col("other_component")) & can_be_similar)
        .drop("other_size", "other_rest")
    )
    return (
        null_safe_join(
            component_matches, short_prefixes, ["shingle", "other_component"], "inner"
        )
        .filter(
            can_be_similar
            & meets_threshold(
                _overlap_upper_bound(F.col("summary"), F.col("other_summary"))
            )
        )
        .select(
            F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")
        )
    )
