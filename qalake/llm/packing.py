"""Packing documents into training sequences of a fixed number of tokens.

Best-two-fit: a sequence is filled greedily with the longest pieces that still fit; then its
smallest piece gives way to two unpacked pieces if those fill the widened gap more tightly.

Pieces are dealt at random into groups of a bounded size, and each group is packed by one task, so
the work spreads over the cluster and at most one sequence per group stays partly filled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.llm.bpe import SLICE_BYTES, broadcast_tokenizer, id_lists, shared_tokenizer
from qalake.llm.words import slices
from qalake.session import ship_package, stored

GROUP_PIECES = 50_000


def cut_documents(docs: DataFrame, max_tokens: int = 2048, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text", path: str | None = None) -> DataFrame:
    """Encode whole texts, end each with `end_id` and cut those over `max_tokens`.

    A longer document becomes pieces of `max_tokens`, of which the first may be shorter.  Returns a
    row per piece: `id_column`, `piece` (from 0), `start` (the document's ids before it), `length`
    and `ids` (binary, little-endian unsigned 32-bit).  A null or empty text is one piece that holds
    the end only.  Other columns of the input are not carried.
    """
    content = broadcast_tokenizer(docs, path)
    kind = docs.schema[id_column].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_tokenizer(content)
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, offsets = bpe.encode_column(batch.column("text"))
            ids = np.insert(ids, offsets[1:], np.uint32(end_id))
            offsets = offsets + np.arange(len(offsets))
            size = np.diff(offsets)
            pieces = -(-size // max_tokens)
            owner = np.repeat(np.arange(len(size)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            short = size - (pieces - 1) * max_tokens
            start = np.where(piece > 0, short[owner] + (piece - 1) * max_tokens, 0)
            length = np.where(piece > 0, max_tokens, short[owner])
            columns = {"id": batch.column("id").take(pa.array(owner)), "piece": pa.array(piece, pa.int32()), "start": start, "length": length}
            yield pa.RecordBatch.from_pydict(columns | {"ids": id_lists(ids, np.append(offsets[owner] + start, offsets[-1]))})

    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return narrow.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_column)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length (1 to `capacity`) and its offset in that bin."""
    waiting: dict[int, list[int]] = {}
    for k in np.argsort(-lengths, kind="stable").tolist():
        waiting.setdefault(int(lengths[k]), []).append(k)
    present = sum(1 << length for length in waiting)  # bit n: some piece of n tokens waits
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def longest(limit: int) -> int:
        return (present & ((2 << limit) - 1)).bit_length() - 1

    def tightest_pair(room: int) -> tuple[int, int, int]:
        best = (0, 0, 0)
        a = longest(room - 1)
        while 2 * a > best[0] and a > 0:
            b = longest(min(a, room - a))
            if b == a and len(waiting[a]) < 2:
                b = longest(a - 1)
            if b > 0 and a + b > best[0]:
                best = (a + b, a, b)
                if a + b == room:
                    break
            a = longest(a - 1)
        return best

    current = 0
    while present:
        free, taken = capacity, []
        while free and (length := longest(free)) > 0:
            taken.append((length, waiting[length].pop()))
            if not waiting[length]:
                present ^= 1 << length
            free -= length
        if free and present:
            smallest, k = taken[-1]
            total, a, b = tightest_pair(free + smallest)
            if total > smallest:
                taken.pop()
                for length in (a, b):
                    taken.append((length, waiting[length].pop()))
                    if not waiting[length]:
                        present ^= 1 << length
                waiting[smallest].append(k)
                present |= 1 << smallest
        place = 0
        for length, k in taken:
            bins[k], offsets[k] = current, place
            place += length
        current += 1
    return bins, offsets


def pack_sequences(pieces: DataFrame, capacity: int = 2048, length_column: str = "length", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give each piece a place in a sequence of at most `capacity` tokens.

    Writes the pieces to the shared folder once, then adds `sequence_id` (unique numbers with gaps)
    and `offset` (gapless from 0) to them; input columns of these names are replaced.  Both are null
    where the length is null, below 1 or over the capacity.  Expects narrow rows: all columns go
    through one shuffle.
    """
    ship_package(pieces.sparkSession)
    numbered = pieces.drop("sequence_id", "offset").withColumn("__row", F.monotonically_increasing_id())
    numbered = stored(numbered, "pieces")
    groups = max(1, -(-numbered.count() // group_pieces))

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        length = table.column("__length").to_numpy()
        fits = (length > 0) & (length <= capacity)
        bins, offsets = best_two_fit(length[fits], capacity)
        placed = np.zeros((2, len(length)), np.int64)
        placed[0, fits] = (table.column("__group")[0].as_py() << 32) + bins
        placed[1, fits] = offsets
        for name, values in zip(("sequence_id", "offset"), placed):
            table = table.append_column(name, pa.array(values, mask=~fits))
        return table.drop_columns(["__row", "__group", "__length"])

    grouped = numbered.withColumns({"__group": F.pmod(F.xxhash64("__row"), F.lit(groups)).cast("long"), "__length": F.coalesce(F.col(length_column).cast("long"), F.lit(0))})
    schema = pieces.drop("sequence_id", "offset").schema.add("sequence_id", "long").add("offset", "long")
    return grouped.groupBy("__group").applyInArrow(pack, schema)
