"""Document lengths in flat token files that have no index.

A flat file is one long array of token ids in which an end-of-document id follows every document.
Files are cut into blocks that are searched in parallel.  A prefix scan over the blocks' summaries
(how many documents ended before, and where the last one did) then stitches documents that cross
block borders, however many blocks they span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qalake.session import ship_package, stored
from qalake.sources.files import FileAccess

BLOCK_TOKENS = 8 << 20


def count_tokens(files: DataFrame, end_id: int, id_type: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The documents of the files listed by `path` and `length` (bytes).

    Returns `path`, `document` (from 0), `start` (tokens before it in the file), `n_tokens` (without
    the end id) and `closed`, false for tokens after the last end id.  Empty files have no documents;
    an end id right after another closes an empty document.  A path listed twice counts once, and
    bytes after the last whole token are left out.  Other columns are not carried.
    """
    ship_package(files.sparkSession)
    access = FileAccess()
    width = np.dtype(id_type).itemsize
    sized = files.groupBy("path").agg(F.max("length").alias("length")).select("path", (F.col("length") / width).cast("long").alias("total")).where("total > 0")
    blocks = sized.select("path", "total", F.explode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(block_tokens).cast("long"))).alias("begin"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, total, begin in zip(*(batch.column(c).to_pylist() for c in ("path", "total", "begin"))):
                source, name = access(path)
                with source.open_input_file(name) as file:
                    file.seek(begin * width)
                    ids = np.frombuffer(file.read(min(block_tokens, total - begin) * width), id_type)
                ends = np.flatnonzero(ids == end_id) + begin
                yield pa.RecordBatch.from_pydict({"path": [path], "begin": pa.array([begin]), "ends": pa.array([ends], pa.list_(pa.int64())), "open": [begin + len(ids) == total and ids[-1] != end_id], "total": pa.array([total])})

    # A given number of partitions, as adaptive execution would join those of a few short rows.
    found = blocks.repartition(max(1, blocks.count()), "path", "begin").mapInArrow(scan, "path string, begin long, ends array<long>, open boolean, total long")
    found = stored(found, "separators")

    before = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "begin", F.size("ends").cast("long").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "begin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"), F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("since")
    )
    ends = F.when(F.col("open"), F.concat("ends", F.array("total"))).otherwise(F.col("ends"))
    stitched = found.withColumn("ends", ends).join(carried, ["path", "begin"])
    listed = stitched.select("path", "documents", "since", "ends", "open", F.posexplode("ends").alias("k", "end"))
    start = F.coalesce(F.get("ends", F.col("k") - 1) + 1, F.col("since"))
    closed = ~(F.col("open") & (F.col("k") == F.size("ends") - 1))
    return listed.select("path", (F.col("documents") + F.col("k")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"), closed.alias("closed"))
