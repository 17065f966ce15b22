"""Score texts with a class-based bigram language model (Brown et al., 1992).

A word's probability is P(class | previous class) * P(word | class). Texts are tokenised by
lowercasing ASCII letters, splitting on ASCII whitespace and appending one end token.

Exact counts for all words are kept in a distributed table. Words that reach a minimum count are
clustered individually. The rest have too few contexts, so they are hashed into buckets by suffix
and each bucket is clustered as a unit. This also assigns a class to out-of-vocabulary words.

Only frequent words are broadcast. The remaining (rare) words are looked up with a join.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.llm.batches import (
    EncodedWords,
    offsets,
    configure_arrow_batch_size,
    segment_sums,
    iter_slices,
    split_words,
)
from retailcast.llm.exchange import cluster_units
from retailcast.llm.frames import (
    null_safe_join,
    stash_input_columns,
    materialize,
    restore_input_columns,
)
from retailcast.llm.perfect_hash import mix64
from retailcast.operators.ranking import with_global_rank

# Clustering unit 0 is the end token, followed by the hash buckets and then the individually
# clustered words. Slots use the same layout, but only frequent words get their own slot.
_N_HASH_BUCKETS = 4096
_FIRST_WORD_UNIT = 1 + _N_HASH_BUCKETS
_SUFFIX_BYTES = 3
# Words are never empty, so the empty string is a safe sentinel for the end token.
_END_TOKEN = ""


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    ``vocabulary`` holds each training ``word``, including the end token, with its count ``n``.
    Its ``own_class`` is null unless the word was clustered individually. ``frequent`` holds the
    frequent words, and ``classes`` maps each slot to a class. ``transitions`` counts class
    bigrams, and ``class_types`` counts the distinct words in each class.
    """

    vocabulary: DataFrame
    frequent: Broadcast
    frequent_counts: np.ndarray
    classes: np.ndarray
    transitions: np.ndarray
    class_types: np.ndarray

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.transitions.sum())

    @property
    def n_texts(self) -> int:
        """The number of training texts."""
        return int(self.transitions[0].sum())

    def step_scores(self) -> np.ndarray:
        """Return the log10 probability of a zero-count token, indexed by (previous class, class).

        Transitions use Witten-Bell smoothing towards the class frequencies. Word counts use
        add-one smoothing, with one pseudocount per class reserved for unseen words.
        """
        counts = self.transitions.sum(axis=0)
        frequencies = (counts + 1) / (counts + 1).sum()
        n_successors = np.maximum((self.transitions > 0).sum(axis=1, keepdims=True), 1)
        p_class = (self.transitions + n_successors * frequencies) / (
            counts[:, None] + n_successors
        )
        p_word = 1 / (counts + self.class_types + 1)
        p_word[0] = 1
        return np.log10(p_class * p_word)

    def word_classes(self) -> DataFrame:
        """Return every training ``word`` with its count ``n`` and its ``word_class``."""
        frequent, classes = self.frequent, self.classes

        def classify(words: pa.Array) -> pa.Array:
            return pa.array(classes[_assign_slots(words, frequent.value)], pa.int32())

        words = self.vocabulary.filter(F.col("word") != _END_TOKEN)
        word_class = F.coalesce("own_class", F.arrow_udf(classify, "int")("word"))
        return words.select("word", "n", word_class.alias("word_class"))


def _assign_slots(words: pa.Array, frequent: pa.Array) -> np.ndarray:
    suffixes = pc.binary_slice(
        words.cast(pa.binary()), -_SUFFIX_BYTES
    ).dictionary_encode()
    codes = np.array(
        [int.from_bytes(s) for s in suffixes.dictionary.to_pylist()], np.uint64
    )
    buckets = (
        1
        + (mix64(codes) % _N_HASH_BUCKETS).astype(np.int32)[suffixes.indices.to_numpy()]
    )
    ranks = pc.index_in(words, frequent).fill_null(-1).to_numpy()
    return np.where(ranks >= 0, _FIRST_WORD_UNIT + ranks, buckets)


def _provisional_labels(
    words: EncodedWords, slots: np.ndarray, labels: np.ndarray
) -> dict[str, pa.Array]:
    """Return each text's packed slot ``labels`` and its ``rare`` words in order.

    A rare word gets its hash bucket's label, negated to flag that a later lookup may replace it.
    """
    is_rare = slots < _FIRST_WORD_UNIT
    provisional = labels[slots]
    provisional[is_rare] *= -1
    starts = offsets(words.per_text)
    buffers = [
        None,
        *map(pa.py_buffer, ((starts * labels.itemsize).astype(np.int32), provisional)),
    ]
    return {
        "labels": pa.Array.from_buffers(pa.binary(), len(words.per_text), buffers),
        "rare": pa.ListArray.from_arrays(
            offsets(is_rare)[starts].astype(np.int32),
            words.distinct.take(words.positions[is_rare]),
        ),
    }


def _collect_corrections(label_col: str) -> Column:
    """Collect a text's looked-up labels, each packed with its rare-word index (``place``)."""
    packed = F.shiftleft(F.col("place").cast("long"), 32) + F.col(label_col)
    return F.collect_list(packed).alias("corrections")


def _apply_corrections(
    packed_labels: pa.Array, corrections: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened final labels and the token count per text, including end tokens."""
    n_words = pc.binary_length(packed_labels).to_numpy() // dtype.itemsize
    starts = offsets(n_words)
    provisional = np.frombuffer(b"".join(packed_labels.to_pylist()), dtype)
    labels = np.abs(provisional)
    rare_indices = np.flatnonzero(provisional < 0)
    n_corrections = pc.list_value_length(corrections).fill_null(0).to_numpy()
    first_rare = np.repeat(np.searchsorted(rare_indices, starts[:-1]), n_corrections)
    positions, corrected_labels = np.divmod(corrections.flatten().to_numpy(), 1 << 32)
    labels[rare_indices[first_rare + positions]] = corrected_labels
    return np.insert(labels, starts[1:], 0), n_words + 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"word": [_END_TOKEN], "n": [len(batch)]})
        for words in map(split_words, iter_slices(batch["text"])):
            yield pa.record_batch(
                {"word": words.distinct, "n": np.bincount(words.positions)}
            )


def _unit_totals(
    bucketed_words: DataFrame, word_units: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Count the tokens and distinct words in each clustering unit."""

    def to_buckets(words: pa.Array) -> pa.Array:
        return pa.array(_assign_slots(words, words[:0]), pa.int32())

    unit = F.when(F.col("word") == _END_TOKEN, 0).otherwise(
        F.arrow_udf(to_buckets, "int")("word")
    )
    sums = (
        bucketed_words.withColumn("unit", unit)
        .groupBy("unit")
        .agg(F.sum("n"), F.count("*"))
    )
    sums = sums.union(word_units.select("unit", "n", F.lit(1)))
    units, *counts = (column.to_numpy() for column in sums.toArrow().columns)
    totals = np.zeros((2, units.max(initial=_N_HASH_BUCKETS) + 1), np.int64)
    totals[:, units] = counts
    return totals[0], totals[1]


def _encode_texts_as_units(
    texts: DataFrame, frequent: Broadcast, slot_units: np.ndarray, rare_units: DataFrame
) -> DataFrame:
    """Encode each text as provisional unit ``labels`` plus ``corrections`` from ``rare_units``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in map(split_words, iter_slices(batch["text"])):
                slots = _assign_slots(words.distinct, frequent.value)[words.positions]
                yield pa.record_batch(_provisional_labels(words, slots, slot_units))

    encoded = texts.mapInArrow(encode_batches, "labels binary, rare array<string>")
    indexed = materialize(
        encoded.withColumn("row", F.monotonically_increasing_id()), "drafted-units"
    )
    rare_tokens = indexed.select("row", F.posexplode("rare").alias("place", "word"))
    matched = null_safe_join(rare_tokens, rare_units, ["word"], "inner")
    corrections = matched.groupBy("row").agg(_collect_corrections("unit"))
    return indexed.join(corrections, "row", "left").select("labels", "corrections")


def fit_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    n_sweeps: int = 3,
    min_count: int = 20,
    min_share: float = 1e-6,
    seed: int = 42,
) -> ClassModel:
    """Fit word counts, classes and class transitions on the full ``text`` of each row in ``docs``.

    Words that occur at least ``min_count`` times are clustered individually, regardless of corpus
    size. Those that also make up at least ``min_share`` of the tokens (at most ``1 / min_share``
    words) are broadcast as frequent words; this affects performance but not the model. Clustering
    holds a count and a class per clustered word in memory, but not the words themselves.

    A null or empty text contributes only its end token, and duplicate rows each count. Empty input
    produces a model that is uniform over the classes.
    """
    if not 2 <= n_classes <= 1024:
        raise ValueError("There must be 2 to 1024 classes, the end token's included")
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select("text")
    counts = texts.mapInArrow(_count_words, "word string, n long")
    vocabulary = materialize(
        counts.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary"
    )
    n_tokens = vocabulary.agg(F.sum("n")).first()[0] or 0
    is_word_unit = (F.col("n") >= min_count) & (F.col("word") != _END_TOKEN)
    is_frequent = F.col("n") >= min_share * n_tokens
    bucketed_words = vocabulary.filter(~is_word_unit)
    ranked = with_global_rank(vocabulary.filter(is_word_unit), [F.col("word")], "rank")
    unit = (F.col("rank") + _N_HASH_BUCKETS).cast("int").alias("unit")
    word_units = materialize(ranked.select("word", "n", unit), "word-units")
    frequent_table = word_units.filter(is_frequent).toArrow().sort_by("word")
    frequent = docs.sparkSession.sparkContext.broadcast(
        frequent_table["word"].combine_chunks()
    )
    slot_units = np.append(
        np.arange(_FIRST_WORD_UNIT), frequent_table["unit"].to_numpy()
    ).astype(np.int32)
    unit_tokens, unit_types = _unit_totals(bucketed_words, word_units)

    def to_units(batch: pa.RecordBatch) -> np.ndarray:
        return _apply_corrections(
            batch["labels"], batch["corrections"], np.dtype(np.int32)
        )[0]

    encoded = _encode_texts_as_units(
        texts, frequent, slot_units, word_units.filter(~is_frequent)
    )
    classes, transitions = cluster_units(
        encoded, to_units, unit_tokens, n_classes, n_sweeps, seed
    )

    def classify(units: pa.Array) -> pa.Array:
        return pa.array(classes[units.to_numpy()], pa.int32())

    classified = word_units.select(
        "word", "n", F.arrow_udf(classify, "int")("unit").alias("own_class")
    )
    return ClassModel(
        materialize(classified, "word-classes").unionByName(
            bucketed_words, allowMissingColumns=True
        ),
        frequent,
        frequent_table["n"].to_numpy(),
        classes[slot_units],
        transitions,
        np.bincount(classes, unit_types, n_classes),
    )


def _make_partial_scorer(model: ClassModel) -> Callable[[str], Column]:
    """Build a UDF that computes the score components that do not need the rare-word lookup."""
    frequent, classes = model.frequent, model.classes
    log_counts = np.concatenate(
        [np.zeros(_FIRST_WORD_UNIT), np.log10(model.frequent_counts + 1)]
    )

    def score_slice(words: EncodedWords) -> pa.Array:
        slots = _assign_slots(words.distinct, frequent.value)[words.positions]
        fields = {
            "n_tokens": words.per_text + 1,
            "n_frequent": segment_sums(
                slots >= _FIRST_WORD_UNIT, words.per_text
            ).astype(np.int64),
            "log_counts": segment_sums(log_counts[slots], words.per_text),
            **_provisional_labels(words, slots, classes),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def score_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_slice(split_words(texts)) for texts in iter_slices(batch)]
        )

    return F.arrow_udf(
        score_batch,
        "struct<n_tokens: long, n_frequent: long, log_counts: double, labels: binary,"
        " rare: array<string>>",
    )


def _make_path_scorer(model: ClassModel) -> Callable[[str, str], Column]:
    """Build a UDF that applies label corrections and sums step scores over each class sequence."""
    step_scores = model.step_scores()
    dtype = model.classes.dtype

    def score_batch(packed_labels: pa.Array, corrections: pa.Array) -> pa.Array:
        sequence, n_tokens = _apply_corrections(packed_labels, corrections, dtype)
        return pa.array(
            segment_sums(step_scores[np.roll(sequence, 1), sequence], n_tokens)
        )

    return F.arrow_udf(score_batch, "double")


def score_texts(
    docs: DataFrame, model: ClassModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score the full ``text`` of each row and return the ``keep`` columns with the results.

    ``score`` is the text's log10 probability. ``perplexity`` is the inverse probability per token
    and is low for fluent, in-domain text. ``base_score`` is the log10 probability under an add-one
    unigram baseline. ``n_known`` is how many of the ``n_tokens`` were seen in training.

    A null or empty text consists of only its end token. Rows are scored independently, so ids may
    be null or duplicated.
    """
    passthrough = docs.select(*keep)
    scored = docs.select(
        *keep, _make_partial_scorer(model)("text"), F.monotonically_increasing_id()
    )
    partial_scores = materialize(
        scored.toDF(*stash_input_columns(passthrough).columns, "parts", "row"),
        "partial-scores",
    )
    rare_tokens = partial_scores.select(
        "row", F.posexplode("parts.rare").alias("place", "word")
    )
    rare_stats = (
        null_safe_join(rare_tokens, model.vocabulary, ["word"], "inner")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("n") + 1)).alias("rare_log_counts"),
            _collect_corrections("own_class"),
        )
    )
    path_score = _make_path_scorer(model)("parts.labels", "corrections")
    parts = F.col("parts")
    log_counts = parts.log_counts + F.coalesce("rare_log_counts", F.lit(0.0))
    smoothed_total = model.n_tokens + model.class_types.sum() + 1
    return restore_input_columns(
        partial_scores.join(rare_stats, "row", "left").withColumn("steps", path_score),
        passthrough,
        n_tokens=parts.n_tokens,
        n_known=parts.n_frequent
        + F.coalesce("n_rare", F.lit(0))
        + int(model.n_texts > 0),
        base_score=log_counts
        + float(np.log10(model.n_texts + 1))
        - parts.n_tokens * float(np.log10(smoothed_total)),
        score=log_counts + F.col("steps"),
        perplexity=F.pow(F.lit(10.0), -(log_counts + F.col("steps")) / parts.n_tokens),
    )
