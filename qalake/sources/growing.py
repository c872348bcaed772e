"""Shard files that the crawler is still appending to, as a stream of lines.

Spark's own file source reads a file once and misses what is appended later.  This source remembers
how many bytes of each file were read, so each micro-batch holds just the new lines.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from qalake.sources.files import FileAccess
from qalake.sources.shards import SHARD_SUFFIX

#: Bytes of new text that one task reads.
BLOCK_BYTES = 16 << 20
LOOK_BACK_BYTES = 1 << 16


class GrowingShards(DataSource):
    """Format `growing_shards`: the lines of the `.json` files directly in the folder given as path.

    A row is a whole line: its file (`shard`), the first byte of the block that holds its line break
    (`block`), its place among the lines that end in this block (`at`, from 1) and the text (`line`).
    A line whose line break is not written yet waits for a later micro-batch.  The offset names every
    file with its size.
    """

    @classmethod
    def name(cls) -> str:
        return "growing_shards"

    def schema(self) -> str:
        return "shard string, block long, at long, line string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _Reader(self.options["path"])


class _Reader(DataSourceStreamReader):
    def __init__(self, folder: str):
        self.folder = folder
        self.files = FileAccess()

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        files, root = self.files(self.folder)
        found = files.get_file_info(fs.FileSelector(root, allow_not_found=True))
        return {f.base_name: f.size for f in sorted(found, key=lambda f: f.base_name) if f.is_file and f.base_name.endswith(SHARD_SUFFIX)}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        """Blocks of new bytes; small ones share a task."""
        tasks, size = [], BLOCK_BYTES
        for name, stop in end.items():
            for a in range(start.get(name, 0), stop, BLOCK_BYTES):
                b = min(a + BLOCK_BYTES, stop)
                if size + b - a > BLOCK_BYTES:
                    tasks.append([])
                    size = 0
                tasks[-1].append((name, a, b))
                size += b - a
        return [InputPartition(blocks) for blocks in tasks]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        files, root = self.files(self.folder)
        for name, start, stop in partition.value:
            with files.open_input_file(f"{root}/{name}") as file:
                lines = lines_ending_in(file, start, stop)
            if lines:
                columns = {"shard": [name] * len(lines), "block": [start] * len(lines), "at": range(1, len(lines) + 1), "line": lines}
                yield pa.RecordBatch.from_pydict(columns)


def lines_ending_in(file, start: int, stop: int) -> list[str]:
    """The lines whose line break lies in these bytes; the first may begin before them."""
    file.seek(start)
    whole, line_break, _ = file.read(stop - start).rpartition(b"\n")
    if not line_break:
        return []
    heads, at = [], start
    while at > 0 and not (heads and b"\n" in heads[-1]):
        before = max(0, at - LOOK_BACK_BYTES)
        file.seek(before)
        heads.append(file.read(at - before))
        at = before
    head = b"".join(reversed(heads)).rpartition(b"\n")[2]
    return [line.decode("utf-8", "replace") for line in (head + whole).split(b"\n")]
