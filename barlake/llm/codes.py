"""Token-id files with random access: directly addressable codes.

Each id is split into 8-bit chunks, lowest first. Level k holds the k-th chunk of every id
that has one, a bitmap that marks which of them continue on the next level, and the number
of marks before every 512th bit. The position of an id's next chunk is the number of marks
before it, so one id is read with a few lookups and nothing around it is decoded.

A written folder holds segment files and ``segments.json``, which lists them in order. All
integers are little-endian. A segment starts with five 64-bit numbers: a marker, documents,
ids, levels and bytes of the level table; then come the document ids, the end of each document, the
length of each level, and for each level its chunks, bitmap and mark counts.
"""

from __future__ import annotations

import json
import uuid
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = int.from_bytes(b"dac-ids1", "little")
RANK_STEP = 512
NO_ID = np.iinfo(np.int64).min  # stands for a null document id

#: Byte-level vocabularies write a byte as its Latin-1 character if that is visible, and number the others from 256 on.
_HIDDEN = [b for b in range(256) if b == 32 or not chr(b).isprintable()]
BYTE_SIGNS = "".join(chr(256 + _HIDDEN.index(b)) if b in _HIDDEN else chr(b) for b in range(256))
#: Latin letters, then punctuation: each of the two is encoded by itself. An apostrophe could begin an ending such as 's.
SIMPLE_WORD = r"^[ \n]?[A-Za-zÀ-ÖØ-öø-ɏ]+[!-&(-/:-@\[-`{-~]*\z"
#: What the library or Python takes for white space.
WHITE = r"[\s\x0b\x1c-\x1f\x85\p{Z}]"
PUNCTUATION = r"([!-/:-@\[-`{-~]+)\z"


def binaries(offsets: np.ndarray, data: pa.Buffer) -> pa.Array:
    """Byte strings that lie one after another in a buffer."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype("<i8")), data])


def joined(lists: pa.Array, values: pa.Array, places: np.ndarray) -> pa.Array:
    """For each list, the values at its places put together."""
    taken = values.take(pa.array(places))
    ends = np.frombuffer(taken.buffers()[1], "<i8", len(taken) + 1)
    return binaries(ends[np.asarray(lists.offsets)], taken.buffers()[2])


class ByteWordEncoder:
    """Packed ids (little-endian unsigned 32-bit) of texts, for a byte-level BPE file of the tokenizers library.

    Texts are cut before each space and line break, and each distinct word goes to the library
    once for many texts. The library cuts there as well, except within some runs of white
    space; texts with such runs are encoded whole. Words are remembered without their
    punctuation; beyond ``limit`` bytes, only those of the last texts are kept.
    """

    def __init__(self, path: str, limit: int = 50_000_000):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

        self.tokenizer = Tokenizer.from_file(path)
        cut = self.tokenizer.pre_tokenizer
        if self.tokenizer.normalizer or not isinstance(cut, ByteLevel) or cut.add_prefix_space or not cut.use_regex:
            raise ValueError(f"{path} does not cut plain byte-level words")
        added = self.tokenizer.get_added_tokens_decoder().values()
        if any(t.lstrip or t.rstrip or t.single_word or t.content.split() != [t.content] for t in added):
            raise ValueError(f"{path} has added tokens that take in white space or depend on their neighbours")
        self.added = [t.content for t in added]
        self.ready_cut = Tokenizer(self.tokenizer.model)
        self.ready_cut.pre_tokenizer = CharDelimiterSplit(" ")
        self.begins = np.zeros(self.tokenizer.get_vocab_size(), bool)  # ids that begin with a space or line break
        self.begins[[i for piece, i in self.tokenizer.get_vocab().items() if piece[0] in (BYTE_SIGNS[32], BYTE_SIGNS[10])]] = True
        self.signs = " " + BYTE_SIGNS[1:]  # a zero byte ends a stretch that is encoded by itself
        self.limit = limit
        self.known, self.known_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def texts(self, texts: pa.Array, size: int = 16_000_000) -> Iterator[bytes]:
        """The packed ids of each text, in order; null counts as empty. Works on about ``size`` bytes at a time."""
        texts = texts.cast(pa.large_string()).fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + size, "right")))
            yield from self._some(texts.slice(first, last - first))
            first = last

    def _some(self, texts: pa.Array) -> Iterator[bytes]:
        whole = pc.match_substring(texts, "\0").to_numpy(zero_copy_only=False)
        marked = pc.if_else(pa.array(whole), "", texts)
        for sign in " \n":
            marked = pc.replace_substring(marked, sign, "\0" + sign)
        cut = pc.split_pattern(marked, "\0")
        words = cut.flatten().dictionary_encode()
        which = words.indices.to_numpy()
        special = self._any(words.dictionary, self.added)
        packed, places = self._words(words.dictionary, special)
        # A run of white space that goes on after a cut, or ends at an added token, may be one piece for the library.
        open_end = pc.match_substring_regex(words.dictionary, WHITE + r"\z").to_numpy(zero_copy_only=False)
        goes_on = pc.match_substring_regex(words.dictionary, rf"^[ \n]({WHITE}|\z)").to_numpy(zero_copy_only=False) | special
        odd = np.flatnonzero(open_end[which[:-1]] & goes_on[which[1:]]) + 1
        whole[np.searchsorted(np.asarray(cut.offsets), odd, "right") - 1] = True
        for i, ids in enumerate(joined(cut, packed, places[which])):
            yield self._whole([texts[i].as_py()])[0] if whole[i] else ids.as_py()

    @staticmethod
    def _any(words: pa.Array, parts: list[str]) -> np.ndarray:
        """Which of the words hold one of the parts."""
        found = np.zeros(len(words), bool)
        for part in parts:
            found |= pc.match_substring(words, part).to_numpy(zero_copy_only=False)
        return found

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: pa.Array, special: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Packed ids, and the place of each word's among them."""
        simple = pc.match_substring_regex(words, SIMPLE_WORD).to_numpy(zero_copy_only=False) & ~special
        cut = pc.split_pattern(pc.replace_substring_regex(words.filter(pa.array(simple)), PUNCTUATION, "\0\\1"), "\0")
        stems = cut.flatten().dictionary_encode()
        at = self._learn(stems.dictionary)
        packed = joined(cut, self.known_ids, at[stems.indices.to_numpy()])
        if self.known.nbytes + self.known_ids.nbytes > self.limit:
            self.known, self.known_ids = stems.dictionary, self.known_ids.take(pa.array(at))
        others = pa.array(self._whole(words.filter(pa.array(~simple)).to_pylist()), pa.large_binary())
        places = np.where(simple, np.cumsum(simple) - 1, len(packed) + np.cumsum(~simple) - 1)
        return pa.concat_arrays([packed, others]), places

    def _learn(self, stems: pa.Array) -> np.ndarray:
        """The place of each stem among the known ones, after adding those that are new."""
        at = pc.index_in(stems, value_set=self.known)
        new = at.is_null()
        unknown = stems.filter(new)
        places = at.fill_null(0).to_numpy().astype(np.int64)
        places[new.to_numpy(zero_copy_only=False)] = np.arange(len(self.known), len(self.known) + len(unknown))
        self.known_ids = pa.concat_arrays([self.known_ids, self._stems(unknown)])
        self.known = pa.concat_arrays([self.known, unknown])
        return places

    def _stems(self, stems: pa.Array, at_once: int = 500) -> pa.Array:
        """The packed ids of letters, which may follow a space or line break, and of punctuation.

        Many go to the library in one call. Only their first ids begin with a space or line
        break, which tells them apart; those without one get a line break that is taken off again.
        """
        bare = pc.match_substring_regex(stems, r"^[^ \n]").to_numpy(zero_copy_only=False)
        led = pc.replace_substring_regex(stems, r"^\n?([^ \n])", "\n\0\\1").to_pylist()
        ids = [np.zeros(0, "<u4")]
        for i in range(0, len(led), at_once):
            written = charmap_decode("\0".join(led[i : i + at_once]).encode(), "strict", self.signs)[0]
            ids.append(np.array(self.ready_cut.encode_batch_fast([written], add_special_tokens=False)[0].ids, "<u4"))
        found = np.concatenate(ids)
        starts = np.flatnonzero(self.begins[found])
        if len(starts) != len(stems):
            raise ValueError("the vocabulary joins words")
        kept = np.ones(len(found), bool)
        kept[starts[bare]] = False
        ends = np.concatenate(([0], np.cumsum(kept)))[np.append(starts, len(found))]
        return binaries(ends * 4, pa.py_buffer(found[kept]))


@lru_cache(maxsize=1)  # one for each worker process, which keeps its words from task to task
def byte_bpe_encoder(path: str) -> ByteWordEncoder:
    return ByteWordEncoder(path)


@dataclass
class Level:
    chunks: np.ndarray  # uint8
    more: np.ndarray  # bitmap, lowest bit first
    marks: np.ndarray  # uint64, marks before every 512th bit


def pack(ids: np.ndarray) -> list[Level]:
    """The levels of a sequence of ids below 2**32. An empty sequence has one empty level."""
    levels = []
    rest = ids.astype(np.uint32)
    while True:
        more = rest > 255
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP)) if len(more) else np.zeros(0, np.int64)
        marks = np.concatenate(([0], np.cumsum(counts, dtype=np.uint64)[:-1])) if len(more) else counts
        levels.append(Level((rest & 255).astype(np.uint8), np.packbits(more, bitorder="little"), marks.astype("<u8")))
        if not more.any():
            return levels
        rest = rest[more] >> 8


def marks_before(level: Level, i: int) -> int:
    """How many of a level's first ``i`` ids continue on the next level."""
    if i >= len(level.chunks):
        return int(level.marks[-1]) + int(np.bitwise_count(level.more[(len(level.marks) - 1) * 64 :]).sum()) if i else 0
    step, bits = divmod(i, RANK_STEP)
    whole, left = divmod(bits, 8)
    own = level.more[step * 64 : step * 64 + whole + 1]
    return int(level.marks[step]) + int(np.bitwise_count(own[:whole]).sum()) + (int(own[whole]) & ((1 << left) - 1)).bit_count()


def token(levels: list[Level], i: int) -> int:
    """The id at one position."""
    value = 0
    for k, level in enumerate(levels):
        value |= int(level.chunks[i]) << (8 * k)
        if not level.more[i // 8] >> (i % 8) & 1:
            break
        i = marks_before(level, i)
    return value


def tokens(levels: list[Level], start: int, stop: int) -> np.ndarray:
    """The ids of a range of positions."""
    out = np.zeros(stop - start, "<u4")
    at = np.arange(stop - start)
    for k, level in enumerate(levels):
        out[at] |= level.chunks[start:stop].astype(np.uint32) << np.uint32(8 * k)
        bits = np.unpackbits(level.more[start // 8 : (stop + 7) // 8], bitorder="little")
        at = at[bits[start % 8 :][: stop - start].astype(bool)]
        if not len(at):
            break
        start = marks_before(level, start)
        stop = start + len(at)
    return out


def segment_bytes(doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> bytes:
    levels = pack(ids)
    sizes = np.array([len(x.chunks) for x in levels], "<u8")
    head = np.array([MARKER, len(doc_ids), len(ids), len(levels), sizes.nbytes], "<u8")
    parts = [head, doc_ids.astype("<i8"), ends.astype("<u8"), sizes]
    for level in levels:
        parts += [level.chunks, level.more, level.marks]
    return b"".join(x.tobytes() for x in parts)


class Segment:
    """One segment file, read without copying."""

    def __init__(self, data: bytes):
        marker, docs, self.n_tokens, levels, _ = (int(x) for x in np.frombuffer(data, "<u8", 5))
        if marker != MARKER:
            raise ValueError("not a token-id segment")
        at = 40

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, kind, n, at)
            at += out.nbytes
            return out

        self.doc_ids, self.ends = take("<i8", docs), take("<u8", docs).astype(np.int64)
        self.levels = [
            Level(take("u1", n), take("u1", (n + 7) // 8), take("<u8", (n + RANK_STEP - 1) // RANK_STEP))
            for n in map(int, take("<u8", levels))
        ]

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n_tokens:
            raise IndexError(i)
        return token(self.levels, i)


def write_codes(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
    segment_tokens: int = 8_000_000,
) -> None:
    """Encode every whole text, append ``end_id`` and write the ids in ascending order of the document id.

    A null text counts as empty; a null document id comes first and is written as the lowest
    64-bit number; rows with the same id stay in the order of their texts. ``path`` is a new
    folder that all executors share. Each segment is written under a passing name and then
    renamed, so a repeated task leaves one whole file. An empty table gives no segments.
    """

    def write(batches):
        store, root = fs.FileSystem.from_uri(path)
        store.create_dir(root, recursive=True)
        encoder = byte_bpe_encoder(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        part, number = TaskContext.get().partitionId(), 0
        held_docs: list[int] = []
        held: list[bytes] = []
        size = 0

        def flush() -> pa.RecordBatch:
            nonlocal number, size
            name = f"ids-{part:06d}-{number:06d}"
            lengths = np.array([len(x) // 4 for x in held])
            data = segment_bytes(np.array(held_docs, np.int64), np.cumsum(lengths), np.frombuffer(b"".join(held), "<u4"))
            passing = f"{root}/.{name}-{uuid.uuid4().hex}"
            with store.open_output_stream(passing) as out:
                out.write(data)
            store.move(passing, f"{root}/{name}")
            row = pa.RecordBatch.from_pydict({"name": [name], "docs": [len(held)], "tokens": [int(lengths.sum())]})
            held_docs.clear()
            held.clear()
            number, size = number + 1, 0
            return row

        for batch in batches:
            ids = batch["id"].cast(pa.int64()).fill_null(int(NO_ID)).to_pylist()
            for doc, packed in zip(ids, encoder.texts(batch["text"])):
                held_docs.append(doc)
                held.append(packed + end)
                size += len(packed) // 4 + 1
                if size >= segment_tokens:
                    yield flush()
        if held:
            yield flush()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    segments = ordered.mapInArrow(write, "name string, docs long, tokens long").collect()  # a row for each file
    store, root = fs.FileSystem.from_uri(path)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/segments.json") as out:
        out.write(json.dumps([r.asDict() for r in sorted(segments, key=lambda r: r["name"])]).encode())


def read_codes(spark: SparkSession, path: str, batch_tokens: int = 1_000_000) -> DataFrame:
    """Every document of a written folder: ``doc_id``, ``start`` (ids before it) and ``ids``, packed as unsigned 32-bit."""
    store, root = fs.FileSystem.from_uri(path)
    with store.open_input_stream(f"{root}/segments.json") as source:
        segments = json.loads(source.read())
    starts = np.concatenate(([0], np.cumsum([s["tokens"] for s in segments]))).astype(int).tolist()
    names = [s["name"] for s in segments]

    def read(batches) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(path)
        for k in (k for batch in batches for k in batch["id"].to_pylist()):
            with store.open_input_stream(f"{root}/{names[k]}") as source:
                segment = Segment(source.read())
            first, begin = 0, 0
            while first < len(segment.ends):
                last = max(first + 1, int(np.searchsorted(segment.ends, begin + batch_tokens, "right")))
                ends = segment.ends[first:last]
                packed = tokens(segment.levels, begin, int(ends[-1])).tobytes()
                offsets = np.concatenate(([begin], ends)) - begin
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(segment.doc_ids[first:last], mask=segment.doc_ids[first:last] == NO_ID),
                        pa.array(offsets[:-1] + begin + starts[k]),
                        pa.array([packed[4 * a : 4 * b] for a, b in zip(offsets, offsets[1:])], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )
                first, begin = last, int(ends[-1])

    return spark.range(0, len(names), 1, max(1, len(names))).mapInArrow(read, "doc_id long, start long, ids binary")
