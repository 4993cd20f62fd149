"""Best-fit packing of documents into training sequences, with certified bin counts.

Pieces are dealt out over partitions, and each partition is packed by best-fit
decreasing.  Dual-feasible functions give a lower bound on the sequences that its pieces
need; a partition that meets its bound is certified and gives up only its emptiest
sequence, one with a gap gives up every sequence that has room left.  What was given up
is exchanged between partitions and packed again, as long as that saves sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.storage import schema_with, stored
from roastery.llm.token_pieces import token_pieces

PARTITION_PIECES = 50_000


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that these pieces need at least.

    The functions map lengths so that any sequence's mapped total stays within one:
    for a threshold t, pieces over ``capacity - t`` count as full and those under t as
    nothing; for a number k, lengths are rounded down to k-ths in the way of Fekete and
    Schepers.  The largest rounded-up total over all functions holds.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * size)
    t = np.arange(0, capacity // 2 + 1)
    full = number[-1] - number[capacity - t]
    middle = total[capacity - t] - np.where(t > 0, total[t - 1], 0)
    bound = int((full + -(-middle // capacity)).max())
    for k in range(1, 21):
        scaled = (k + 1) * size
        parts = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        bound = max(bound, int(-(-(counts * parts).sum() // (k * capacity))))
    return bound


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(sequence, offset) of each piece and the number of sequences."""
    order = np.argsort(-lengths, kind="stable")
    bins = np.empty(len(lengths), dtype=np.int64)
    offsets = np.empty(len(lengths), dtype=np.int64)
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, used = 0, 0  # bit r is set if some sequence has room for r tokens
    for i, size in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = rooms[room].pop()
            if not rooms[room]:
                open_rooms &= ~(1 << room)
        else:
            at, room, used = used, capacity, used + 1
        bins[i], offsets[i] = at, capacity - room
        if room > size:
            rooms[room - size].append(at)
            open_rooms |= 1 << (room - size)
    return bins, offsets, used


def _pack_round(pieces: DataFrame, capacity: int, partitions: int, turn: int) -> DataFrame:
    """Pack each partition; ``open`` marks the pieces whose sequences it gives up."""
    seed = F.xxhash64(F.lit(turn), "doc_id", "piece", "length", "ids_crc32")
    schema = schema_with(pieces, "sequence_id long, offset long, open boolean")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        lengths = table.column("length").to_numpy()
        bins, offsets, used = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, weights=lengths, minlength=used)
        if used > lower_bound(lengths, capacity):
            given = filled < capacity
        else:
            given = (np.arange(used) == filled.argmin()) & (filled < capacity)
        number = (((turn << 24) + TaskContext.get().partitionId()) << 32) + bins
        for name, values in (("sequence_id", number), ("offset", offsets), ("open", given[bins])):
            table = table.append_column(name, pa.array(values))
        yield from table.to_batches(max_chunksize=50_000)

    return pieces.repartition(partitions, seed).mapInArrow(pack, schema)


def pack_documents(
    documents: DataFrame, capacity: int = 1024, tokenizer_file: str | None = None, end_id: int = 2, with_ids: bool = False
) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as the rounds find.

    Returns one row per piece: doc_id, piece, start (the document's tokens before it),
    length, ids_crc32, sequence_id and offset (place in the sequence, gapless from 0);
    ``with_ids`` adds the ids.  Null and empty texts take one token, their end id.
    Repeated documents are packed each; an empty table gives no rows.
    """
    whole = token_pieces(documents, capacity, tokenizer_file, end_id, with_ids)
    # The rounds move only the pieces' sizes; their ids join them at the end.
    whole = stored(whole.withColumn("piece_id", F.monotonically_increasing_id()) if with_ids else whole, "token-pieces")
    pieces = whole.drop("ids")
    columns = [*pieces.columns, "sequence_id", "offset"]
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    rest, done, turn = pieces.where(F.col("length") < capacity), [full], 0
    count = rest.count()
    while count:
        partitions = -(-count // PARTITION_PIECES)
        packed = stored(_pack_round(rest, capacity, partitions, turn), f"packing-{turn}")
        sequences = F.countDistinct("sequence_id")
        given, before = packed.where("open").agg(F.count("*"), sequences).first()
        if turn and packed.agg(sequences).first()[0] >= used:  # no sequence saved
            done.append(last.where("open").select(columns))
            break
        if partitions == 1 or not given:
            done.append(packed.select(columns))
            break
        done.append(packed.where(~F.col("open")).select(columns))
        last, used, count, turn = packed, before, given, turn + 1
        rest = packed.where("open").select(pieces.columns)
    result = done[0].select(columns)
    for part in done[1:]:
        result = result.unionByName(part)
    return result.join(whole.select("piece_id", "ids"), "piece_id").drop("piece_id") if with_ids else result
