"""Byte-pair encoding and decoding of whole texts with a segment tree over adjacent pair ranks.

Every pair of neighbouring tokens is a leaf that holds its merge rank and place; an inner node
holds the smaller of its two children, so the root names the leftmost pair of the lowest rank.
Merging it changes three leaves, each in logarithmic time, until no mergeable pair remains.  Words
of up to 64 bytes are merged together, one numpy row each; longer ones have a tree of their own.

The ids equal those of the `tokenizers` library for byte-level BPE files: special tokens in a text
get their own id, no others are added, truncation and padding are unused.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.llm.words import IS_SPACE, slices, text_bytes
from qalake.session import ship_package

TOKENIZER_FILE = "byte_bpe_50k.json"
LONG_WORD = 64
#: Bytes of text encoded at once: each distinct word in them is merged once.
SLICE_BYTES = 8 << 20

#: Unicode white space.
_SPACE = r"\t-\r \x85\xa0  -     　"
#: The public split pattern of byte-level BPE vocabularies.
_WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_NONE = np.int64(1) << 62

OTHER, LETTER, DIGIT, SIGN, SPACE = range(5)
#: First bytes of characters among which there is white space beyond ASCII.
IS_WIDE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
#: The kind of each ASCII character; bytes of other characters may be of any.
KINDS = np.array([SPACE if IS_SPACE[b] else OTHER if b < 32 or b > 126 else LETTER if chr(b).isalpha() else DIGIT if chr(b).isdigit() else SIGN for b in range(256)], np.uint8)


def tokenizer_path(path: str | None = None) -> str:
    """The vocabulary file: `path`, or the byte-level one in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> dict[str, int]:
    """The printable characters that byte-level vocabulary files use for the 256 bytes."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteBpe:
    """A byte-level BPE vocabulary; `text` is the content of its JSON file."""

    def __init__(self, text: str):
        parsed = json.loads(text)
        vocab = parsed["model"]["vocab"]
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in parsed.get("added_tokens") or []}
        self.pieces = [b""] * (max([*vocab.values(), *special.values()]) + 1)
        for token, i in vocab.items():
            self.pieces[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in special.items():
            self.pieces[i] = token.encode()
        self.special = special
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parsed["model"]["merges"]]
        self.merged = np.array([vocab[a + b] for a, b in merges] or [0], np.int32)
        self.pairs = {(vocab[a], vocab[b]): rank for rank, (a, b) in reversed(list(enumerate(merges)))}
        self._index_pairs()
        self.byte_ids = np.zeros(256, np.int32)
        for letter, b in letters.items():
            self.byte_ids[b] = vocab[letter]
        grid = self.byte_ids.astype(np.int64)
        self.byte_ranks = self._ranks(np.repeat(grid, 256), np.tile(grid, 256)).reshape(256, 256)
        self.piece_bytes = pa.array(self.pieces, pa.binary())

    def _index_pairs(self) -> None:
        """Two hash tables of mergeable pairs: the few that find their place in the first taken are in the second."""
        keys = np.array([(a << 32) | b for a, b in self.pairs], np.int64)
        ranks = np.array(list(self.pairs.values()), np.int64)
        self.tables = []
        for bits in (20, 16):
            at = _slots(keys, bits)
            _, first = np.unique(at, return_index=True)
            self.tables.append((bits, np.full(1 << bits, -1), np.full(1 << bits, _NONE)))
            self.tables[-1][1][at[first]], self.tables[-1][2][at[first]] = keys[first], ranks[first]
            keys, ranks = np.delete(keys, first), np.delete(ranks, first)
        self.more_pairs = dict(zip(keys.tolist(), ranks.tolist()))  # those of which both places were taken

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32) | right
        found = np.full(keys.shape, _NONE)
        for bits, known, ranks in self.tables:
            at = _slots(keys, bits)
            found = np.where(known[at] == keys, ranks[at], found)
        for key, rank in self.more_pairs.items():
            found[keys == key] = rank
        return found

    def _merge_short(self, data: np.ndarray, starts: np.ndarray, length: np.ndarray, width: int) -> np.ndarray:
        """Merge words of up to `width` bytes, a power of two; returns a row of ids for each, -1 where merged away."""
        n, bits = len(starts), np.int64(width.bit_length() - 1)
        inside = np.arange(width) < length[:, None]
        raw = data[np.minimum(starts[:, None] + np.arange(width), len(data) - 1)]
        ids = np.where(inside, self.byte_ids[raw], -1)
        after = np.tile(np.arange(1, width + 1, dtype=np.int16), (n, 1))
        before = np.tile(np.arange(-1, width - 1, dtype=np.int16), (n, 1))
        tree = np.full((n, 2 * width), _NONE)
        rank = self.byte_ranks[raw[:, :-1], raw[:, 1:]]
        tree[:, width:-1] = np.where(inside[:, 1:] & (rank < _NONE), (rank << bits) | np.arange(width - 1), _NONE)
        size = width // 2
        while size:
            np.minimum(tree[:, 2 * size : 4 * size : 2], tree[:, 2 * size + 1 : 4 * size : 2], out=tree[:, size : 2 * size])
            size //= 2

        def put(rows, places, values):
            node = places.astype(np.int64) + width
            tree[rows, node] = values
            for _ in range(int(bits)):
                values = np.minimum(values, tree[rows, node ^ 1])
                node >>= 1
                tree[rows, node] = values

        def leaf(rows, left, right):
            found = self._ranks(ids[rows, left], ids[rows, right])
            return np.where(found < _NONE, (found << bits) | left, _NONE)

        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while len(rows):
            root = tree[rows, 1]
            left = root & (width - 1)
            gone = after[rows, left]
            right = after[rows, gone]
            ids[rows, left] = self.merged[root >> bits]
            ids[rows, gone] = -1
            after[rows, left] = right
            put(rows, gone, np.full(len(rows), _NONE))
            more = right < length[rows]
            before[rows[more], right[more]] = left[more]
            value = np.full(len(rows), _NONE)
            value[more] = leaf(rows[more], left[more], right[more])
            put(rows, left, value)
            ahead = before[rows, left]
            more = ahead >= 0
            put(rows[more], ahead[more], leaf(rows[more], ahead[more].astype(np.int64), left[more]))
            rows = rows[tree[rows, 1] < _NONE]
        return ids

    def _merge_long(self, word: np.ndarray) -> np.ndarray:
        """Merge one word of any length with a tree of its own."""
        ids = self.byte_ids[word].tolist()
        n = len(ids)
        width = 1 << (n - 1).bit_length()
        none, pairs, merged = (1 << 62, 0), self.pairs, self.merged
        tree = [none] * (2 * width)
        for k in range(n - 1):
            if (rank := pairs.get((ids[k], ids[k + 1]))) is not None:
                tree[width + k] = (rank, k)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def put(place, value):
            node = place + width
            tree[node] = value
            while node > 1:
                node >>= 1
                a, b = tree[2 * node], tree[2 * node + 1]
                tree[node] = a if a < b else b

        def leaf(left, right):
            rank = pairs.get((ids[left], ids[right]))
            return none if rank is None else (rank, left)

        while tree[1] is not none and tree[1] != none:
            rank, left = tree[1]
            gone = after[left]
            right = after[gone]
            ids[left], ids[gone], after[left] = int(merged[rank]), -1, right
            put(gone, none)
            if right < n:
                before[right] = left
                put(left, leaf(left, right))
            else:
                put(left, none)
            if before[left] >= 0:
                put(before[left], leaf(before[left], left))
        return np.array([i for i in ids if i >= 0], np.uint32)

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of different words (binary) in one array, and where each word's ids start."""
        data, starts = text_bytes(words)
        length = np.diff(starts)
        groups, sizes = [], np.zeros(len(length), np.int64)
        width = 2
        while width <= LONG_WORD:
            group = np.flatnonzero((length <= width) & (length > (width // 2 if width > 2 else -1)))
            for some in np.array_split(group, len(group) * width // (1 << 18) + 1):
                if len(some):
                    ids = self._merge_short(data, starts[some], length[some], width)
                    kept = ids >= 0
                    sizes[some] = kept.sum(axis=1)
                    groups.append((some, ids[kept]))
            width *= 2
        for k in np.flatnonzero(length > LONG_WORD):
            ids = self._merge_long(data[starts[k] : starts[k + 1]])
            sizes[k] = len(ids)
            groups.append((np.array([k]), ids))
        ends = np.append(0, np.cumsum(sizes))
        flat = np.zeros(ends[-1], np.uint32)
        for some, ids in groups:
            flat[_places(ends[some], sizes[some])] = ids
        return flat, ends

    def _encode_words(self, words: pa.Array, merge) -> tuple[np.ndarray, np.ndarray]:
        """Ids and offsets of words (binary) in order; `merge` gets each different one once."""
        coded = words.dictionary_encode()
        ids, ends = merge(coded.dictionary)
        which = coded.indices.to_numpy()
        sizes = np.diff(ends)[which]
        return ids[_places(ends[which], sizes)], np.append(0, np.cumsum(sizes))

    def _encode_stretches(self, stretches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and offsets of different stretches of text, most of which are single words."""
        data, starts = text_bytes(stretches)
        whole = _are_words(data, starts)
        ids, ends = self._merge(stretches.filter(pa.array(whole)))
        others = [_WORD.findall(t.decode()) for t in stretches.filter(pa.array(~whole)).to_pylist()]
        if not others:
            return ids, ends
        more, word_ends = self._encode_words(pa.array([w.encode() for ws in others for w in ws], pa.binary()), self._merge)
        more_ends = word_ends[np.cumsum([0, *map(len, others)])]
        begin, sizes = np.zeros(len(whole), np.int64), np.zeros(len(whole), np.int64)
        begin[whole], sizes[whole] = ends[:-1], np.diff(ends)
        begin[~whole], sizes[~whole] = more_ends[:-1] + len(ids), np.diff(more_ends)
        return np.concatenate([ids, more])[_places(begin, sizes)], np.append(0, np.cumsum(sizes))

    def _encode_plain(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and offsets of the texts, taking special tokens for ordinary text."""
        data, offsets = text_bytes(column)
        starts = _stretches(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts, len(data))
        stretches = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
        ids, ends = self._encode_words(stretches, self._encode_stretches)
        return ids, ends[np.searchsorted(starts, offsets)]

    def encode_column(self, column: pa.Array, special: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids start; null is empty.

        With `special` false, the strings of special tokens are ordinary text.
        """
        if not special or not any(pc.any(pc.match_substring(column, t)).as_py() for t in self.special):
            return self._encode_plain(column)
        parts = [self.split_special.split(t or "") for t in column.to_pylist()]
        ids, offsets = self._encode_plain(pa.array(["" if p in self.special else p for ps in parts for p in ps], pa.string()))
        pieces = np.split(ids, offsets[1:-1])
        for k, p in enumerate(p for ps in parts for p in ps):
            if p in self.special:
                pieces[k] = np.array([self.special[p]], np.uint32)
        ends = np.cumsum([0, *map(len, pieces)])
        return np.concatenate(pieces), ends[np.cumsum([0, *map(len, parts)])]

    def decode_column(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts of the ids; bytes that are no UTF-8 become U+FFFD."""
        data, ends = text_bytes(self.piece_bytes.take(pa.array(ids)))
        ends = ends[offsets].astype(np.int32)
        texts = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
    """A place in a table of 2^bits for each pair."""
    return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * bits)) >> np.uint64(64 - bits)).view(np.int64)


def _places(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of runs that begin here and are so long, run after run."""
    ends = np.cumsum(sizes)
    return np.repeat(begin - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def _kinds(data: np.ndarray) -> np.ndarray:
    """The kind of each byte's character; of those beyond ASCII only the letters À to ÿ are told."""
    kinds = KINDS[data]
    accented = np.flatnonzero(data[:-1] == 0xC3)
    accented = accented[(data[accented + 1] | 0x20) != 0xB7]  # the signs for times and divided by
    kinds[accented] = kinds[accented + 1] = LETTER
    return kinds


def _are_words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which stretches surely are one word: characters of one kind after a space or none, or a lone white space."""
    if not len(data):
        return np.ones(len(starts) - 1, bool)
    kinds, first, sizes = _kinds(data), starts[:-1], np.diff(starts)
    spaced = first[(data[first] == 0x20) & (sizes > 1)]
    kinds[spaced] = kinds[spaced + 1]
    least, most = np.minimum.reduceat(kinds, first), np.maximum.reduceat(kinds, first)
    return (least == most) & (least != OTHER) & ((least != SPACE) | (sizes == 1))


def _stretches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where to cut the texts so that no word is split: at their starts and around lone white space.

    A single ASCII white space between two other characters ends the word before it and, unless it
    is a space, is a word by itself.  Next to bytes that may belong to other Unicode white space
    nothing is cut.  Letters, digits and signs are cut apart too, but for letters after an apostrophe.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    if len(data) > 4:
        space = IS_SPACE[data]
        wide = IS_WIDE[data]
        after_wide = np.zeros(len(data), bool)
        for k in (1, 2, 3):
            after_wide[k:] |= wide[:-k]
        lone = np.zeros(len(data), bool)
        lone[1:-1] = space[1:-1] & ~space[:-2] & ~space[2:] & ~wide[2:] & ~after_wide[1:-1] & ~cut[1:-2] & ~cut[2:-1]
        cut[:-1] |= lone
        cut[1:] |= lone & (data != 0x20)
        kinds = _kinds(data)
        told = (kinds != OTHER) & (kinds != SPACE)
        cut[1:-1] |= told[1:] & told[:-1] & (kinds[1:] != kinds[:-1]) & ~((data[:-1] == 0x27) & (kinds[1:] == LETTER))
    return np.flatnonzero(cut[:-1])


_loaded: dict[int, ByteBpe] = {}


def shared_tokenizer(content) -> ByteBpe:
    """The vocabulary in a broadcast file content, built once in each Python worker."""
    key = hash(content.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = ByteBpe(content.value)
    return _loaded[key]


def broadcast_tokenizer(df: DataFrame, path: str | None = None):
    """Read the vocabulary file (some MB, whatever the corpus) on the driver and send it to all workers."""
    ship_package(df.sparkSession)
    with open(tokenizer_path(path), encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary value for each text: its ids as little-endian unsigned 32-bit integers."""
    ends = pa.py_buffer((offsets * 4).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, ends, pa.py_buffer(ids.astype("<u4"))])


def encode_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", path: str | None = None, decoded: bool = False) -> DataFrame:
    """Encode every whole text.

    Returns a row per input row: `id_column`, `ids` (binary, little-endian unsigned 32-bit) and, on
    request, `decoded`, the text that the ids give back.  Null and empty texts have no ids; other
    columns of the input are not carried.
    """
    content = broadcast_tokenizer(docs, path)
    kind = docs.schema[id_column].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_tokenizer(content)
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, offsets = bpe.encode_column(batch.column("text"))
            columns = {"id": batch.column("id"), "ids": id_lists(ids, offsets)}
            if decoded:
                columns["decoded"] = bpe.decode_column(ids, offsets)
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"id {kind}, ids binary" + ", decoded string" * decoded
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return narrow.mapInArrow(encode, schema).withColumnRenamed("id", id_column)
