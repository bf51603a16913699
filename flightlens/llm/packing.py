"""Best-fit-decreasing packing of documents into training sequences of several allowed lengths.

Documents are split only if they exceed the maximum sequence length. The pieces are hash-partitioned into
bounded-size shards, so every shard has the length distribution of the corpus. Within a shard, pieces are placed
longest first into the open sequence with the tightest fit, regardless of its length. If none has room, a new sequence
is opened at the length with the lowest cost per token. Finally, each sequence is shrunk to the cheapest length that
fits its contents.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.storage.staging import checkpoint

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

_PLACEMENT_SCHEMA = "doc_id bigint, piece int, token_start bigint, n_tokens bigint, sequence_id bigint, capacity int, position int"
_SEQUENCE_BITS = 32


def compute_training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 64,
    attention_length: int = 65_536,
) -> dict[int, float]:
    """Return the training cost, in tokens, of a sequence of each length.

    The cost is the sum of a fixed ``overhead``, the token count and a quadratic attention term, which equals the
    token count at ``attention_length``.
    """
    return {
        length: overhead + length * (1 + length / attention_length)
        for length in lengths
    }


def pack_documents(
    documents: DataFrame,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Pack documents into sequences by ``n_tokens``; ``costs`` maps each allowed sequence length to its cost.

    Returns one row per piece: ``doc_id``, the ``piece`` number, ``token_start`` within the document, ``n_tokens``,
    ``sequence_id``, the sequence's ``capacity`` and the piece's ``position`` in it. A document with a null, zero or
    negative token count yields one 0-token piece that is not assigned to a sequence. Duplicate rows and null ids are
    packed normally, ties are broken by ``doc_id``, and other columns are dropped. The result does not depend on
    partitioning.
    """
    sorted_costs = dict(
        sorted((compute_training_costs() if costs is None else costs).items())
    )
    if not sorted_costs or min(sorted_costs) < 1:
        raise ValueError(
            "Packing needs at least one sequence length, and only positive ones"
        )
    pieces = checkpoint(_pieces(documents, max(sorted_costs)))
    n_shards = max(1, math.ceil(pieces.count() / shard_pieces))

    def pack_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("piece", "ascending"),
            ]
        )
        sizes = rows["n_tokens"].to_numpy()
        placements = np.zeros((3, len(sizes)), np.int64)
        placements[:, sizes > 0] = best_fit_decreasing(
            sizes[sizes > 0].tolist(), sorted_costs
        )
        placements[0] += key[0].as_py() << _SEQUENCE_BITS
        seq_id, capacity, position = (
            pa.array(column, mask=sizes == 0) for column in placements
        )
        piece_cols = {
            name: rows[name] for name in ("doc_id", "piece", "token_start", "n_tokens")
        }
        return pa.table(
            piece_cols
            | {
                "sequence_id": seq_id,
                "capacity": capacity.cast("int32"),
                "position": position.cast("int32"),
            }
        )

    sharded = pieces.withColumn(
        "shard",
        F.pmod(F.xxhash64("doc_id", "piece", "n_tokens", "copy"), F.lit(n_shards)),
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, _PLACEMENT_SCHEMA)


def best_fit_decreasing(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each piece's sequence id, sequence length and position; ``sizes`` must be in descending order."""
    free_spaces: list[int] = []
    seq_ids_by_space: dict[int, list[int]] = defaultdict(list)
    used_tokens, seq_ids, positions, unpacked = [], [], [], sum(sizes)
    for size in sizes:
        best_fit_idx = bisect_left(free_spaces, size)
        if best_fit_idx < len(free_spaces):
            space = free_spaces[best_fit_idx]
            seq_id = seq_ids_by_space[space].pop()
            if not seq_ids_by_space[space]:
                del free_spaces[best_fit_idx]
        else:
            _, space = min(
                (cost / min(length, unpacked), length)
                for length, cost in costs.items()
                if length >= size
            )
            seq_id = len(used_tokens)
            used_tokens.append(0)
        seq_ids.append(seq_id)
        positions.append(used_tokens[seq_id])
        used_tokens[seq_id] += size
        unpacked -= size
        if remaining_space := space - size:
            if not seq_ids_by_space[remaining_space]:
                insort(free_spaces, remaining_space)
            seq_ids_by_space[remaining_space].append(seq_id)
    lengths = [
        min((cost, length) for length, cost in costs.items() if length >= used)[1]
        for used in used_tokens
    ]
    return seq_ids, [lengths[seq_id] for seq_id in seq_ids], positions


def summarize_packing(placements: DataFrame) -> DataFrame:
    """Return the number of ``sequences``, their total ``tokens`` and the ``fill`` ratio for each ``capacity``."""
    packed = placements.where(F.col("sequence_id").isNotNull())
    totals = packed.groupBy("capacity").agg(
        F.count_if(F.col("position") == 0).alias("sequences"),
        F.sum("n_tokens").alias("tokens"),
    )
    return totals.withColumn(
        "fill", F.col("tokens") / (F.col("sequences") * F.col("capacity"))
    )


def _pieces(documents: DataFrame, max_len: int) -> DataFrame:
    """Split documents into pieces of at most ``max_len`` tokens.

    Duplicate rows are numbered in ``copy``, which acts as a salt to spread them across shards.
    """
    total = F.greatest(F.col("n_tokens").cast("bigint"), F.lit(0)).alias("total")
    counts = documents.groupBy(
        F.col("doc_id").cast("bigint").alias("doc_id"), total
    ).count()
    copies = counts.withColumn(
        "batch", F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(max_len)))
    ).withColumn(
        "copy",
        F.explode(F.sequence("batch", F.least(F.col("batch") + max_len, "count") - 1)),
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(max_len)
    )
    pieces = copies.select(
        "doc_id", "copy", "total", F.posexplode(starts).alias("piece", "token_start")
    )
    return pieces.withColumn(
        "n_tokens", F.least(F.col("total") - F.col("token_start"), F.lit(max_len))
    ).drop("total")
