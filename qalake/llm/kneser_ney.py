"""Interpolated modified Kneser-Ney scores of texts under an n-gram model of a corpus.

Spark first numbers all words, frequent ones low.  Then it counts the longest runs of words, and from
those, order by order, how many different words come before each shorter run.  Tasks send packed,
already summed arrays instead of a row per run.  The model stays in the shared folder in parts.  To
score texts, their runs go to the parts that know them, and only sums per text come back, so no process
reads the whole model.
"""

from __future__ import annotations

import io
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.llm.words import hash_words, scramble, slices
from qalake.session import new_run_dir, ship_package, short_lived_shuffles, stored
from qalake.sources.files import FileAccess

#: Stands for the end of a text, which also comes before its first word.
END = np.uint64(0x5851F42D4C957F2D)
#: The number of all new words.
NEW = (1 << 32) - 1
MERGE_ENTRIES = 8 << 20
#: A part of the model is for about so many tokens of the corpus, or fewer.
PART_TOKENS = 1 << 20
#: Runs of three or more words that share the last but one lie in so many parts, as some words are very frequent.
SPREAD = 4


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    joined, amount = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(joined, kind="stable")
    joined, amount = joined[order], amount[order]
    first = np.flatnonzero(np.append(True, joined[1:] != joined[:-1])) if len(joined) else np.zeros(0, np.int64)
    return joined[first], np.add.reduceat(amount, first) if len(first) else amount


class _Counter:
    """Counts of 64-bit keys, merged whenever many have gathered."""

    def __init__(self):
        self.keys, self.counts, self.size = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0

    def add(self, keys: np.ndarray) -> None:
        distinct, counts = np.unique(keys, return_counts=True)
        self.keys.append(distinct)
        self.counts.append(counts)
        self.size += len(distinct)
        if self.size > MERGE_ENTRIES:
            keys, counts = self.total()
            self.keys, self.counts, self.size = [keys], [counts], 0

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        return _summed(self.keys, self.counts)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and the number of tokens of each text."""
    hashes, sizes = hash_words(column)
    return np.insert(hashes, np.cumsum(sizes), END), sizes + 1


def _pack(values: np.ndarray) -> bytes:
    """Compress an array; bytes of equal weight lie together, as those of small numbers are alike."""
    planes = np.ascontiguousarray(values).reshape(-1, 1).view(np.uint8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes, kind: str, rows: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd"), np.uint8)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(width, len(planes) // width).T).view(kind).reshape(rows, len(planes) // width // rows)


def _save(files: FileAccess, folder: str, **arrays: np.ndarray) -> str:
    """Write arrays under a name of their own, so that a repeated task can't disturb another."""
    target, root = files(folder)
    target.create_dir(root, recursive=True)
    name = uuid.uuid4().hex
    for key, array in arrays.items():
        with target.open_output_stream(f"{root}/{name}.{key}.npy") as out:
            np.save(out, array)
    return f"{folder}/{name}"


@lru_cache(maxsize=100_000)
def _mapped(files: FileAccess, path: str, key: str) -> np.ndarray:
    """An array of the model, mapped into memory; a store without local paths is copied once.

    The mapping outlives its file handle, so models of any number of parts need no open files, and
    a copy's name is gone as soon as it is mapped.
    """
    source, name = files(f"{path}.{key}.npy")
    if isinstance(source, fs.LocalFileSystem):
        return _map(name)
    with source.open_input_stream(name) as stream, tempfile.NamedTemporaryFile() as copy:
        while block := stream.read(1 << 20):
            copy.write(block)
        copy.flush()
        return _map(copy.name)


def _map(name: str) -> np.ndarray:
    with pa.memory_map(name) as file:
        np.lib.format.read_magic(file)
        _, _, kind = np.lib.format.read_array_header_1_0(file)
        start = file.tell()
        file.seek(0)
        return np.frombuffer(file.read_buffer(), kind, offset=start)


def _runs(files: FileAccess, path: str, n: int) -> np.ndarray:
    """A part's runs of `n` words, sorted by all words but the last, with their counts in the last row."""
    if not path:
        return np.zeros((n + 1, 0), np.uint32)
    source, name = files(f"{path}.runs.npy")
    with source.open_input_stream(name) as stream:
        return _unpack(np.load(io.BytesIO(stream.read())).tobytes(), "<u4", n + 1)


def _discounts(numbers: list[int]) -> list[float]:
    """What to take off counts of 1, 2 and more, from how many keys occur 1, 2, 3 and 4 times."""
    n1, n2, n3, n4 = numbers
    if not (n1 and n2):
        return [0.5, 0.5, 0.5]
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 1.5]
    return [min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1)]


def _spectrum(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def _key(grams: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each column of word numbers."""
    key = np.full(grams.shape[1], len(grams), np.uint64)
    for numbers in grams:
        key = scramble(key * np.uint64(0x9E3779B97F4A7C15) + numbers.astype(np.uint64))
    return key


def _firsts(rows: np.ndarray) -> np.ndarray:
    """Where columns differ from the one before."""
    changed = np.zeros(rows.shape[1], bool)
    changed[:1] = True
    for row in rows:
        changed[1:] |= row[1:] != row[:-1]
    return np.flatnonzero(changed)


def _distinct(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The distinct columns, sorted by all words but the last, and below them the sums of their counts."""
    keys = np.zeros(grams.shape[1], np.uint64)
    for k, numbers in enumerate((*grams[-2::-1], grams[-1])):
        if k > 1:
            keys = np.unique(keys, return_inverse=True)[1].astype(np.uint64)
        keys = keys << np.uint64(32) | numbers
    order = np.argsort(keys)
    grams, counts = grams[:, order], counts[order].astype(np.int64)
    first = _firsts(grams)
    return np.vstack([grams[:, first], (np.add.reduceat(counts, first) if len(first) else counts).astype(np.uint32)])


def _find(known: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each run stands among the known ones, sorted as by `_distinct`; where these have other words
    before the last than the run before; and which of those places has the words before each run's last.

    Places of runs that are not known are -1.
    """
    groups, at = np.zeros(known.shape[1], np.uint64), np.zeros(own.shape[1], np.int64)
    first, after = _firsts(known[:0]), at
    for numbers, wanted in zip((*known[-2::-1], known[-1]), (*own[-2::-1], own[-1])):
        context, after = first, at
        keys = groups << np.uint64(32) | numbers
        changed = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        first = np.flatnonzero(changed)
        distinct, keys = keys[first], at.astype(np.uint64) << np.uint64(32) | wanted
        at = np.searchsorted(distinct, keys)
        at = np.where((after >= 0) & (np.append(distinct, np.uint64(0))[at] == keys) & (at < len(distinct)), at, -1)
        groups = np.cumsum(changed, dtype=np.uint64) - np.uint64(1)
    return at, context, after


def _split(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part with the places that belong to it, in order."""
    small = len(part) and part.max() < 1 << 16
    order = np.argsort(part.astype(np.uint16) if small else part, kind="stable")  # numbers of 16 bits sort much faster
    first = _firsts(part[order][None])
    for a, b in zip(first, np.append(first[1:], len(part))):
        yield int(part[order[a]]), order[a:b]


@dataclass
class Level:
    """Runs of one length: where their parts lie, their discounts, and totals over all of them."""

    paths: list[str]
    discounts: list[float]
    total: int
    rest: float

    def off(self, counts: np.ndarray) -> np.ndarray:
        return np.append(0, self.discounts)[np.minimum(counts, 3)]


@dataclass
class KneserNeyModel:
    """Where the model's parts lie and its totals; small, whatever the corpus.

    Words are in `parts` parts, by their hashes.  Runs of two words are in `groups` parts by the first,
    longer ones in `SPREAD` parts for each of these, by the word before.  So all that a run's chance needs
    lies in one part of each length.  `shares` says among how many tasks to deal a part's work.
    """

    parts: int
    order: int = 2
    tokens: int = 0
    vocabulary: int = 0
    groups: int = 1
    words: list[str] = field(default_factory=list)
    levels: list[Level] = field(default_factory=list)
    shares: list[int] = field(default_factory=list)
    files: FileAccess = field(default_factory=FileAccess)

    def part_of(self, hashes: np.ndarray) -> np.ndarray:
        """Parts of the words are ranges of hashes."""
        return ((hashes >> np.uint64(32)) * np.uint64(self.parts)) >> np.uint64(32)

    def numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word and how often the corpus has it; `hashes` are sorted."""
        found, counts = np.full(len(hashes), NEW, np.uint32), np.zeros(len(hashes), np.int64)
        borders = np.searchsorted(self.part_of(hashes), np.arange(self.parts + 1))
        for k, (a, b) in enumerate(zip(borders, borders[1:])):
            if a < b and self.words[k]:
                known = _mapped(self.files, self.words[k], "hashes")
                at = np.minimum(np.searchsorted(known, hashes[a:b]), len(known) - 1)
                own = np.flatnonzero(known[at] == hashes[a:b])
                found[a + own] = _mapped(self.files, self.words[k], "numbers")[at[own]]
                counts[a + own] = _mapped(self.files, self.words[k], "counts")[at[own]]
        return found, counts

    def part_of_runs(self, grams: np.ndarray) -> np.ndarray:
        if len(grams) == 1:
            return grams[0] % self.parts
        group = _key(grams[-2:-1]) % np.uint64(self.groups)
        return (group * np.uint64(SPREAD) + _key(grams[-3:-1]) % np.uint64(SPREAD) if len(grams) > 2 else group).astype(np.int64)

    def grams(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's word number below those of the words before it, its word's count, and text sizes.

        Ends come before each text.
        """
        tokens, sizes = _tokens(column)
        distinct, which = np.unique(np.append(tokens, END), return_inverse=True)
        numbers, counts = self.numbers(distinct)
        numbers, end = numbers[which[:-1]], numbers[which[-1]]
        place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.stack([np.where(place >= k, np.roll(numbers, k), end) for k in reversed(range(self.order))]), counts[which[:-1]], sizes

    def chances(self, part: int, grams: np.ndarray) -> np.ndarray:
        """The chance of each run's last word after the others; all runs belong to `part`."""
        seen, lowest = np.zeros(grams.shape[1], np.int64), self.levels[0]
        old = np.flatnonzero(grams[-1] != NEW)
        for k, own in _split(grams[-1, old] % self.parts):
            seen[old[own]] = _mapped(self.files, lowest.paths[k], "counts")[grams[-1, old[own]] // self.parts]
        chance = (seen - lowest.off(seen)) / max(1, lowest.total) + lowest.rest / (self.vocabulary + 1)
        for n, level in enumerate(self.levels[1:], 2):
            known = _runs(self.files, level.paths[part // SPREAD if n == 2 < self.order else part], n)
            counts, own = known[-1].astype(np.int64), grams[-n:]
            at, first, after = _find(known[:-1], own)
            seen = np.append(counts, 0)[at]
            sums, rest = (np.append(np.add.reduceat(c, first) if len(first) else c, 0)[after] for c in (counts, level.off(counts)))
            chance = np.where(sums > 0, (seen - level.off(seen) + rest * chance) / np.maximum(sums, 1), chance)
        return chance

    def plain(self, count: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        """Totals of each text that need no runs."""
        starts = np.cumsum(sizes) - sizes
        total = lambda values: np.add.reduceat(values, starts) if len(starts) else values
        return {"n_tokens": sizes, "n_known": total((count > 0).astype(np.int64)), "base_score": total(np.log10((count + 1) / (self.tokens + self.vocabulary + 1)))}

    def score(self, column: pa.Array) -> dict[str, np.ndarray]:
        """Totals of each of a few texts, in this process; see `score_texts` for many."""
        grams, count, sizes = self.grams(column)
        score, text = np.zeros(len(sizes)), np.repeat(np.arange(len(sizes)), sizes)
        for part, own in _split(self.part_of_runs(grams)):
            score += np.bincount(text[own], np.log10(self.chances(part, grams[:, own])), len(sizes))
        return self.plain(count, sizes) | {"score": score}


def _by_part(rows: DataFrame, merge: Callable[[int, pa.Table], dict], schema: str) -> DataFrame:
    def merged(table: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(merge(table.column("part")[0].as_py(), table))

    return rows.groupBy("part").applyInArrow(merged, schema)


def _arrays(table: pa.Table, column: str, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), kind) for value in table.column(column)] if table.num_rows else []


def train(docs: DataFrame, text_column: str = "text", parts: int | None = None, order: int = 2) -> KneserNeyModel:
    """Count all words and runs of up to `order` words of whole texts; a null text is empty.

    `parts` cuts the model into about so many files of each kind.  If not given, they follow the shuffle
    partitions, the splits of the input and the number of tokens, so a larger corpus gives more parts, not
    larger ones.  Raises ValueError beyond 4 billion different words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "kneser-ney")
    texts = docs.select(F.col(text_column).cast("string").alias("text"))
    model = KneserNeyModel(parts or max(int(spark.conf.get("spark.sql.shuffle.partitions")), texts.rdd.getNumPartitions()), order)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter()
        for batch in slices(batches, "text"):
            counter.add(_tokens(batch.column("text"))[0])
        keys, counts = counter.total()
        for part, own in _split(model.part_of(keys)):
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "keys": [keys[own].tobytes()], "counts": [counts[own].tobytes()]})

    def merge_words(part: int, table: pa.Table) -> dict:
        """Write the part's words; the k-th most frequent has number k * parts + part."""
        hashes, counts = _summed(_arrays(table, "keys", "<u8"), _arrays(table, "counts", "<i8"))
        if len(hashes) * model.parts >= NEW:
            raise ValueError("more than 4 billion different words; leave out rare ones")
        numbers = np.empty(len(hashes), np.uint32)
        numbers[np.argsort(-counts, kind="stable")] = np.arange(len(hashes)) * model.parts + part
        small = np.uint32 if counts.max() <= NEW else np.int64
        path = _save(model.files, folder, hashes=hashes, numbers=numbers, counts=counts.astype(small))
        return {"part": pa.array([part], pa.int32()), "path": [path], "n": [len(hashes)], "tokens": [int(counts.sum())]}

    with short_lived_shuffles(spark):
        merged = _by_part(texts.mapInArrow(count_words, "part int, keys binary, counts binary"), merge_words, "part int, path string, n long, tokens long")
        words = {r["part"]: r for r in stored(merged, "words").collect()}
    model.words = [words[k]["path"] if k in words else "" for k in range(model.parts)]
    model.vocabulary, model.tokens = (sum(r[key] for r in words.values()) for key in ("n", "tokens"))
    model.groups = parts or max(model.parts, model.tokens // PART_TOKENS)
    if order > 2:
        model.groups = -(-model.groups // SPREAD)
    counted = KneserNeyModel(model.parts, order, model.tokens, model.vocabulary, model.groups, model.words)

    def packed(runs: np.ndarray) -> Iterator[pa.RecordBatch]:
        for part, own in _split(counted.part_of_runs(runs[:-1])):
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "runs": [_pack(runs[:, own])]})

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            grams = counted.grams(batch.column("text"))[0]
            yield from packed(_distinct(grams, np.ones(grams.shape[1], np.int64)))

    def shorten(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Runs without their first word, with the number of different words that were there."""
            for batch in batches:
                for path in batch.column("path").to_pylist():
                    runs = _runs(counted.files, path, n)
                    yield from packed(_distinct(runs[1:-1], np.ones(runs.shape[1], np.int64)))

        return shortened

    def merge_grams(n: int) -> Callable[[int, pa.Table], dict]:
        def merge(part: int, table: pa.Table) -> dict:
            """Write the part's runs, or for single words their counts in the order of their numbers."""
            runs = np.concatenate([_unpack(value.as_py(), "<u4", n + 1) for value in table.column("runs")], axis=1)
            runs = _distinct(runs[:-1], runs[-1])
            counts = runs[-1].astype(np.int64)
            if n > 1:
                arrays = {"runs": np.frombuffer(_pack(runs), np.uint8)}
            else:
                arrays = {"counts": np.zeros(int(runs[0].max()) // counted.parts + 1, np.uint32)}
                arrays["counts"][runs[0] // counted.parts] = runs[-1]
            return {"part": pa.array([part], pa.int32()), "path": [_save(counted.files, folder, **arrays)], "numbers": [[*_spectrum(counts), len(counts), int(counts.sum())]]}

        return merge

    rows = texts.mapInArrow(count_grams, "part int, runs binary")
    for n in range(order, 0, -1):
        with short_lived_shuffles(spark):
            totals = {r["part"]: r for r in stored(_by_part(rows, merge_grams(n), "part int, path string, numbers array<long>"), f"runs-{n}").collect()}
        n1, n2, n3, n4, kinds, total = (sum(r["numbers"][k] for r in totals.values()) for k in range(6))
        discounts = _discounts([n1, n2, n3, n4])
        rest = sum(d * k for d, k in zip(discounts, (n1, n2, kinds - n1 - n2))) / total if total else 1.0
        size = model.parts if n == 1 else model.groups if n == 2 else model.groups * SPREAD
        model.levels.insert(0, Level([totals[k]["path"] if k in totals else "" for k in range(size)], discounts, total, rest))
        if n == order:
            model.shares = [-(-totals[k]["numbers"][5] * size // (2 * total)) if k in totals else 1 for k in range(size)]
        paths = spark.createDataFrame([(r["path"],) for r in totals.values()], "path string")
        rows = paths.repartition(max(1, len(totals))).mapInArrow(shorten(n), "part int, runs binary")
    return model


def score_texts(docs: DataFrame, model: KneserNeyModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text: a row per input row with `id_column`, `n_tokens` (words and one end),
    `n_known`, `base_score` (add-one word chances) and `score` (the model), both log10.

    Null and empty texts are an end alone.  A text's perplexity is 10 ** (-score / n_tokens).  Other
    columns are not carried, so they may have any names.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    size, shares = len(model.shares), np.array(model.shares)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each slice of the texts a row with what is known of them, and their runs for each part."""
        task = TaskContext.get().partitionId()
        for k, batch in enumerate(slices(batches, "text")):
            grams, count, sizes = model.grams(batch.column("text"))
            ids = batch.column("id")
            row = lambda part, data, ids: pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([task << 32 | k], pa.int64()), pa.array([data], pa.binary()), ids], ["part", "slice", "data", "ids"])
            whole = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
            yield row(-1 - (task + k) % model.parts, _pack(np.stack([*model.plain(count, sizes).values()]).astype(np.float64)), whole)
            part = model.part_of_runs(grams)
            runs = np.vstack([grams, np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)])
            for part, own in _split(part + size * ((task + k) % shares[part])):
                yield row(part, _pack(runs[:, own]), pa.nulls(1, whole.type))

    def look_up(table: pa.Table) -> pa.Table:
        """The sums of each slice's texts over the runs of one part."""
        part = table.column("part")[0].as_py()
        if part < 0:
            return table
        runs = [_unpack(value.as_py(), "<u4", model.order + 1) for value in table.column("data")]
        grams = np.concatenate([r[:-1] for r in runs], axis=1)
        order = np.argsort(grams[-2:][0].astype(np.uint64) << np.uint64(32) | grams[-3:][0])  # neighbours are looked up faster
        scores = np.empty(len(order))
        scores[order] = np.log10(model.chances(part % size, grams[:, order]))
        scores = np.split(scores, np.cumsum([r.shape[1] for r in runs])[:-1])
        sums = [_pack(np.bincount(r[-1], s)) for r, s in zip(runs, scores)]
        return table.set_column(2, "data", pa.array(sums, pa.binary()))

    def add_up(table: pa.Table) -> pa.Table:
        """The texts of one slice with their sums over all parts, always added in the same order."""
        order = np.argsort(table.column("part").to_numpy())
        data = table.column("data")
        n_tokens, n_known, base_score = _unpack(data[int(order[0])].as_py(), "<f8", 3)
        score = np.zeros(len(n_tokens))
        for k in order[1:]:
            own = _unpack(data[int(k)].as_py(), "<f8", 1)[0]
            score[: len(own)] += own
        ids = table.column("ids")[int(order[0])].values
        return pa.Table.from_arrays([ids, pa.array(n_tokens.astype(np.int64)), pa.array(n_known.astype(np.int64)), pa.array(base_score), pa.array(score)], ["id", "n_tokens", "n_known", "base_score", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"part int, slice long, data binary, ids array<{kind}>"
    sums = rows.mapInArrow(send, schema).groupBy("part").applyInArrow(look_up, schema)
    return sums.groupBy("slice").applyInArrow(add_up, f"id {kind}, n_tokens long, n_known long, base_score double, score double").withColumnRenamed("id", id_column)
