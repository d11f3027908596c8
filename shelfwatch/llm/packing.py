"""Pack tokenised documents into training sequences, splitting only those that are too long.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Packing uses only the piece
lengths. They are hash-partitioned into partitions of bounded size, and each partition is packed
with best-fit decreasing. A partition that meets its lower bound is certified optimal and skips
later rounds. The others are paired, and each pair repacks the pieces of its partially filled
sequences. The fullest sequences are then assigned to one of the two partitions, which concentrates
unused capacity in fewer and fewer partitions until whole sequences can be eliminated.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.arrays import lengths_to_offsets
from shelfwatch.llm.batches import unique_column_name
from shelfwatch.llm.bin_packing import best_fit_decreasing, lower_bound
from shelfwatch.llm.bpe import ID_TYPE
from shelfwatch.llm.tables import materialize_lookup
from shelfwatch.operators.joins import union_by_name
from shelfwatch.operators.ranking import with_row_number
from shelfwatch.storage.scratch import stage

_PLACEMENT_SCHEMA = "item long, length long, part long, bin long, offset long, bins long, lower_bound long"
_BINS_PER_PART = 2**32


class PackingResult(NamedTuple):
    """The packed ``pieces`` and the per-partition optimality ``certificates``.

    A certificate holds the partition id (``part``), its counts of ``pieces`` and ``sequences``,
    and the ``lower_bound`` on the sequence count.
    """

    pieces: DataFrame
    certificates: DataFrame


def split_into_pieces(
    encoded: DataFrame, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Append ``end_id`` to each document's ``ids`` and split them into pieces that fit a sequence.

    Only a document's first piece can be shorter than ``capacity``. The output columns are
    ``doc_id``, the zero-based ``piece`` index, the ``start`` token offset, ``length`` and ``ids``.
    Null or empty ids produce one piece containing only the end id. Each row is treated as a
    separate document regardless of its id, and other columns are dropped.
    """
    end_token = F.lit(np.array(end_id, ID_TYPE).tobytes())
    terminated = encoded.select(
        "doc_id", F.concat(F.coalesce("ids", F.lit(b"")), end_token).alias("ids")
    )
    id_width = ID_TYPE.itemsize
    n_tokens = (F.length("ids") / id_width).cast("long")
    ends = F.sequence((n_tokens - 1) % capacity + 1, n_tokens, F.lit(capacity))
    start = F.greatest(F.col("end") - capacity, F.lit(0))
    length = F.col("end") - start
    return terminated.select("*", F.posexplode(ends).alias("piece", "end")).select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        F.substring("ids", start * id_width + 1, length * id_width).alias("ids"),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    part_pieces: int = 16_384,
    exchanges: int = 3,
) -> PackingResult:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    A partition holds about ``part_pieces`` pieces. Partitions above their lower bound exchange
    pieces for at most ``exchanges`` rounds, which never increases the total sequence count. Every
    row is packed, including duplicates, unless its ``length`` is null or outside 1 to ``capacity``,
    in which case both columns are null. Existing columns with these names are replaced. Empty
    input produces an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    item_col = unique_column_name(pieces, "item")
    indexed = stage(
        pieces.withColumn(item_col, F.monotonically_increasing_id()), "pieces"
    )
    lengths = indexed.select(
        F.col(item_col).alias("item"), F.col("length").cast("long")
    )
    lengths = lengths.filter(F.col("length").between(1, capacity))
    n_partitions = max(math.ceil(lengths.count() / part_pieces), 1)

    def pack_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("item")
        bins = best_fit_decreasing(partition["length"].to_numpy(), capacity)
        return _build_placements(
            partition, partition["part"][0].as_py(), bins, capacity
        )

    partitioned = lengths.withColumn(
        "part", F.pmod(F.xxhash64("item"), F.lit(n_partitions))
    )
    initial = stage(
        partitioned.groupBy("part").applyInArrow(pack_partition, _PLACEMENT_SCHEMA),
        "placed",
    )
    placements = _run_exchange_rounds(initial, capacity, exchanges)
    assignments = placements.select(
        F.col("item").alias(item_col),
        (F.col("part") * _BINS_PER_PART + F.col("bin")).alias("sequence_id"),
        "offset",
    )
    certificates = placements.groupBy("part").agg(
        F.count("*").alias("pieces"),
        F.max("bins").alias("sequences"),
        F.max("lower_bound").alias("lower_bound"),
    )
    packed = indexed.join(materialize_lookup(assignments, "places"), item_col, "left")
    return PackingResult(packed.drop(item_col), certificates)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``.

    The lengths define the attention boundaries. Pieces with a null ``sequence_id`` are excluded.
    """
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(
            F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length"))).alias(
                "pieces"
            ),
        )
        .selectExpr(
            "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.length AS lengths"
        )
    )


def _run_exchange_rounds(
    placements: DataFrame, capacity: int, exchanges: int
) -> DataFrame:
    def repack_pair(pair: pa.Table) -> pa.Table:
        return _repack_partition_pair(pair.sort_by("item"), capacity)

    certified = []
    for round_index in range(exchanges):
        above_bound = placements.filter("bins > lower_bound")
        partitions = above_bound.filter("bin = 0 AND offset = 0").select("part")
        if partitions.count() < 2:
            break
        pairs = with_row_number(
            partitions, [F.xxhash64("part", F.lit(round_index))], "number"
        )
        pairs = pairs.selectExpr("part", "(number - 1) div 2 AS pair")
        certified.append(placements.filter("bins <= lower_bound"))
        paired = above_bound.join(pairs, "part").groupBy("pair")
        placements = stage(
            paired.applyInArrow(repack_pair, _PLACEMENT_SCHEMA), "placed"
        )
    return union_by_name(*certified, placements)


def _repack_partition_pair(pair: pa.Table, capacity: int) -> pa.Table:
    lengths = pair["length"].to_numpy()
    part_ids = pair["part"].to_numpy()
    if part_ids.min() == part_ids.max():
        return pair.drop_columns("pair")
    bins = _renumber_bins(part_ids * _BINS_PER_PART + pair["bin"].to_numpy())
    is_underfilled = np.bincount(bins, lengths) < capacity
    repack_mask = is_underfilled[bins]
    repacked = best_fit_decreasing(lengths[repack_mask], capacity)
    if repacked.max() < is_underfilled.sum():
        bins[repack_mask] = len(is_underfilled) + repacked

    fullest_first = np.argsort(-np.bincount(bins, lengths), kind="stable")
    in_first_half = np.cumsum(np.bincount(bins)[fullest_first]) <= len(bins) // 2
    in_first_partition = np.isin(bins, fullest_first[in_first_half])
    splits = (
        (part_ids.min(), in_first_partition),
        (part_ids.max(), ~in_first_partition),
    )
    return pa.concat_tables(
        _build_placements(pair.filter(mask), part_id, bins[mask], capacity)
        for part_id, mask in splits
    )


def _build_placements(
    items: pa.Table, part_id: int, bins: np.ndarray, capacity: int
) -> pa.Table:
    """Return each item's bin and offset, along with the partition's bin count and lower bound."""
    lengths = items["length"].to_numpy()
    bins = _renumber_bins(bins)
    order = np.argsort(bins, kind="stable")
    cumulative_lengths = lengths_to_offsets(lengths[order])
    bin_starts = cumulative_lengths[lengths_to_offsets(np.bincount(bins))]
    offsets = np.empty_like(lengths)
    offsets[order] = cumulative_lengths[:-1] - bin_starts[bins[order]]
    return pa.table(
        {
            "item": items["item"],
            "length": lengths,
            "part": np.full(len(bins), part_id),
            "bin": bins,
            "offset": offsets,
            "bins": np.full(len(bins), len(bin_starts) - 1),
            "lower_bound": np.full(len(bins), lower_bound(lengths, capacity)),
        }
    )


def _renumber_bins(bins: np.ndarray) -> np.ndarray:
    return np.unique(bins, return_inverse=True)[1]
