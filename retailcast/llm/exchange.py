"""Cluster words into classes with the exchange algorithm (Martin, Liermann and Ney, 1998).

Each word moves to the class that most increases the likelihood of a class bigram model. Bigram
counts are sharded by word, and all shards propose moves in parallel for a subset of their words, as
in Uszkoreit and Brants (2008). Only class assignments and class transition counts reach the driver.

Words are encoded as integer *units*. Unit 0 marks a text boundary and is the only unit in class 0.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.llm.frames import materialize
from retailcast.runtime import task_count

_TOKENS_PER_SHARD = 2_000_000
_SHARD_RANGE = (8, 4096)
# Each shard is first aggregated in this many sub-partitions, to reduce skew from frequent words.
_LANES = 16
_TOKENS_PER_COUNT = 2_000_000
_PARTS_PER_SWEEP = 3

Counts = tuple[np.ndarray, np.ndarray]


def _pack_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress sorted keys and their counts. Byte shuffling creates long, compressible runs."""
    values = np.concatenate([np.diff(keys, prepend=0), counts]).astype("<i8")
    byte_width = max(1, (int(values.max()).bit_length() + 7) // 8)
    byte_planes = values.view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    return bytes([byte_width]) + zstandard.compress(byte_planes.tobytes(), 1)


def _unpack_counts(packed: bytes) -> Counts:
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    value_bytes = np.zeros((byte_planes.shape[1], 8), np.uint8)
    for byte_idx, plane in enumerate(byte_planes):
        value_bytes[:, byte_idx] = plane
    deltas, counts = value_bytes.view("<i8").reshape(2, -1)
    return np.cumsum(deltas), counts


def _merge_counts(partials: list[Counts]) -> Counts:
    keys, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


@dataclass(frozen=True)
class _BigramLayout:
    """Storage layout for counts keyed by unit, direction (0 next, 1 previous) and neighbour."""

    n_units: int
    n_shards: int

    @property
    def units_per_shard(self) -> int:
        return math.ceil(self.n_units / self.n_shards)

    @property
    def neighbour_bits(self) -> int:
        return (self.n_units // _LANES).bit_length()

    @property
    def tile_size(self) -> int:
        return 2 * self.units_per_shard << self.neighbour_bits

    def tiles(self, sequence: np.ndarray) -> pa.RecordBatch:
        """Count the bigrams in a unit sequence in both directions, returning one row per tile."""
        row, shard = np.divmod(sequence, self.n_shards)
        column, lane = np.divmod(sequence, _LANES)
        unit_offsets = shard * _LANES * self.tile_size + (
            2 * row << self.neighbour_bits
        )
        neighbour_offsets = lane * self.tile_size + column
        next_keys = unit_offsets[:-1] + neighbour_offsets[1:]
        prev_keys = (
            unit_offsets[1:] + neighbour_offsets[:-1] + (1 << self.neighbour_bits)
        )
        keys, counts = np.unique(
            np.concatenate([next_keys, prev_keys]), return_counts=True
        )
        bounds = np.searchsorted(
            keys, np.arange(self.n_shards * _LANES + 1) * self.tile_size
        )
        tiles = np.flatnonzero(np.diff(bounds))
        packed = [
            _pack_counts(keys[start:stop] - tile * self.tile_size, counts[start:stop])
            for tile, start, stop in zip(tiles, bounds[tiles], bounds[tiles + 1])
        ]
        return pa.record_batch({"tile": tiles, "counts": pa.array(packed, pa.binary())})

    def contexts(
        self, shard: dict, classes: np.ndarray, n_classes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a shard's units, neighbour counts by direction and class, and self-loop counts."""
        units = np.arange(shard["shard"], self.n_units, self.n_shards)
        class_counts = np.zeros(len(units) * 2 * n_classes)
        self_loops = np.zeros(len(units))
        self_loop_keys = (
            2 * np.arange(len(units)) << self.neighbour_bits
        ) + units // _LANES
        for tile in shard["tiles"]:
            lane = tile["tile"] % _LANES
            keys, counts = _unpack_counts(tile["counts"])
            neighbour_classes = classes[lane::_LANES][
                keys & ((1 << self.neighbour_bits) - 1)
            ]
            cells = (keys >> self.neighbour_bits) * n_classes + neighbour_classes
            class_counts += np.bincount(cells, counts, len(class_counts))
            idx = np.minimum(np.searchsorted(keys, self_loop_keys), len(keys) - 1)
            self_loops += counts[idx] * (
                (keys[idx] == self_loop_keys) & (units % _LANES == lane)
            )
        return units, class_counts.reshape(len(units), 2, n_classes), self_loops


def _merge_tile(
    key: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partials, n_buffered = [], 0
    for batch in batches:
        for packed in batch["counts"]:
            partials.append(_unpack_counts(packed.as_py()))
            n_buffered += len(partials[-1][0])
            if n_buffered > max(_TOKENS_PER_COUNT, len(partials[0][0])):
                partials = [_merge_counts(partials)]
                n_buffered = 0
    yield pa.record_batch(
        {"tile": [key[0].as_py()], "counts": [_pack_counts(*_merge_counts(partials))]}
    )


def _count_bigrams(
    texts: DataFrame,
    to_units: Callable[[pa.RecordBatch], np.ndarray],
    layout: _BigramLayout,
) -> DataFrame:
    """Return one row per shard with the packed counts of all bigrams involving its units."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(to_units(batch))
            if sum(map(len, buffer)) >= _TOKENS_PER_COUNT:
                yield layout.tiles(np.concatenate([[0], *buffer]))
                buffer = []
        if buffer:
            yield layout.tiles(np.concatenate([[0], *buffer]))

    schema = "tile long, counts binary"
    n_tasks = task_count(texts.sparkSession)
    shards = (
        texts.mapInArrow(count_partition, schema)
        .repartition(n_tasks, "tile")
        .groupBy("tile")
        .applyInArrow(_merge_tile, schema)
        .withColumn("shard", F.floor(F.col("tile") / _LANES))
        .repartition(n_tasks, "shard")
        .groupBy("shard")
        .agg(F.collect_list(F.struct("tile", "counts")).alias("tiles"))
    )
    return materialize(shards, "bigram-counts")


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent term of the training corpus log-likelihood."""
    return float(
        _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=0)).sum()
    )


def compute_move_gains(
    transitions: np.ndarray,
    source: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the ``log_likelihood`` change from moving a unit from class ``source`` to each class.

    ``next_counts`` and ``prev_counts`` count the unit's successors and predecessors by class.
    ``self_loops`` is the number of times the unit follows itself.
    """
    n_tokens = next_counts.sum()
    next_counts = next_counts.copy()
    prev_counts = prev_counts.copy()
    remaining = transitions.copy()
    next_counts[source] -= self_loops
    prev_counts[source] -= self_loops
    remaining[source] -= next_counts
    remaining[:, source] -= prev_counts
    remaining[source, source] -= self_loops
    class_totals = transitions.sum(axis=0)
    class_totals[source] -= n_tokens

    def delta(counts: np.ndarray, added: np.ndarray) -> np.ndarray:
        return _x_log_x(counts + added) - _x_log_x(counts)

    diag = remaining.diagonal()
    gains = (
        delta(remaining[:, next_counts > 0], next_counts[next_counts > 0]).sum(axis=1)
        + delta(remaining[prev_counts > 0].T, prev_counts[prev_counts > 0]).sum(axis=1)
        + (
            delta(diag, next_counts + prev_counts + self_loops)
            - delta(diag, next_counts)
            - delta(diag, prev_counts)
        )
        - 2 * delta(class_totals, n_tokens)
    )
    return gains - gains[source]


@dataclass(frozen=True)
class _Bigrams:
    shards: DataFrame
    layout: _BigramLayout
    n_classes: int

    def _per_shard(
        self, classes: np.ndarray, shard_fn: Callable, schema: str
    ) -> DataFrame:
        layout, n_classes = self.layout, self.n_classes

        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.to_struct_array():
                    yield pa.record_batch(
                        shard_fn(*layout.contexts(shard.as_py(), classes, n_classes))
                    )

        return self.shards.mapInArrow(map_shards, schema)

    def transitions(self, classes: np.ndarray) -> np.ndarray:
        """Return the matrix of class-to-class transition counts."""
        n_classes = self.n_classes

        def count_transitions(
            units: np.ndarray, contexts: np.ndarray, _: np.ndarray
        ) -> dict:
            counts = np.zeros((n_classes, n_classes), np.int64)
            np.add.at(counts, classes[units], contexts[:, 0].astype(np.int64))
            return {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}

        cells = self._per_shard(classes, count_transitions, "cell long, n long")
        cells, counts = cells.groupBy("cell").sum("n").toArrow().columns
        transitions = np.zeros(n_classes**2)
        transitions[cells.to_numpy()] = counts.to_numpy()
        return transitions.reshape(n_classes, n_classes)

    def best_moves(
        self, classes: np.ndarray, transitions: np.ndarray, eligible: np.ndarray
    ) -> Counts:
        """Return the ``eligible`` units with an improving move, and their target classes.

        Moves are scored independently and sorted by descending gain.
        """
        tolerance = 1e-12 * abs(log_likelihood(transitions))

        def propose_moves(
            units: np.ndarray, contexts: np.ndarray, self_loops: np.ndarray
        ) -> dict:
            targets = np.zeros(len(units), np.int64)
            gains = np.zeros(len(units))
            for idx in np.flatnonzero(eligible[units] & contexts[:, 0].any(axis=1)):
                class_gains = compute_move_gains(
                    transitions, classes[units[idx]], *contexts[idx], self_loops[idx]
                )
                targets[idx] = 1 + class_gains[1:].argmax()
                gains[idx] = class_gains[targets[idx]]
            improves = gains > tolerance
            return {
                "unit": units[improves],
                "target": targets[improves],
                "gain": gains[improves],
            }

        moves = self._per_shard(
            classes, propose_moves, "unit long, target long, gain double"
        ).toArrow()
        moves = moves.sort_by([("gain", "descending"), ("unit", "ascending")])
        return moves["unit"].to_numpy(), moves["target"].to_numpy()


def cluster_units(
    texts: DataFrame,
    to_units: Callable[[pa.RecordBatch], np.ndarray],
    unit_counts: np.ndarray,
    n_classes: int,
    n_sweeps: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's class assignment and the matrix of class transition counts.

    ``to_units`` encodes a batch of ``texts`` as a unit sequence, ending each text with the boundary
    unit. Each sweep considers one move per unit. Simultaneous moves can cancel out each other's
    gains, so if the likelihood does not improve, only the top half by gain is retried. The result
    does not depend on how ``texts`` is partitioned.
    """
    n_units = len(unit_counts)
    n_shards = int(np.clip(unit_counts.sum() // _TOKENS_PER_SHARD, *_SHARD_RANGE))
    layout = _BigramLayout(n_units, n_shards)
    bigrams = _Bigrams(_count_bigrams(texts, to_units, layout), layout, n_classes)

    classes = np.zeros(n_units, np.int16)
    units_by_frequency = 1 + np.argsort(-unit_counts[1:], kind="stable")
    classes[units_by_frequency] = 1 + np.arange(n_units - 1) % (n_classes - 1)
    transitions = bigrams.transitions(classes)

    rng = np.random.default_rng(seed)
    for _ in range(n_sweeps):
        subset_ids = np.concatenate(
            [[-1], rng.integers(_PARTS_PER_SWEEP, size=n_units - 1)]
        )
        prev_classes = classes
        for subset_id in range(_PARTS_PER_SWEEP):
            units, targets = bigrams.best_moves(
                classes, transitions, subset_ids == subset_id
            )
            while len(units):
                new_classes = classes.copy()
                new_classes[units] = targets[: len(units)]
                new_transitions = bigrams.transitions(new_classes)
                if log_likelihood(new_transitions) > log_likelihood(transitions):
                    classes = new_classes
                    transitions = new_transitions
                    break
                units = units[: len(units) // 2]
        if classes is prev_classes:
            break
    return classes, transitions
