"""SentencePiece encoding and decoding that keeps the source position of every piece.

Text is normalised with the character map compiled into the model: at each position the
longest key that matches is replaced, and every byte of the result remembers which source
bytes it came from. A piece covers a stretch of the normalised text, so it is projected to
the source bytes behind that stretch.
"""

from __future__ import annotations

from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.words import WordEncoder

SPACE = "▁".encode()  # how the vocabulary writes a space


class CharacterMap:
    """A model's compiled normalisation rules: a double-array trie over keys, then their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key at a position."""
        if not self.units:
            return None
        found = None
        node = self._children(self.units[0])
        for i in range(start, len(text)):
            node ^= text[i]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != text[i]:
                break
            node ^= self._children(unit)
            if unit >> 8 & 1:
                at = self.units[node] & 0x7FFFFFFF
                found = i + 1 - start, self.replacements[at : self.replacements.index(b"\0", at)]
        return found

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)


@dataclass
class Normalizer:
    """Normalisation as a model's settings ask for it, with the source of every byte."""

    rules: CharacterMap
    dummy_prefix: bool
    trim_spaces: bool

    def __call__(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised bytes and, for each of their ends, the source byte it reaches.

        The second result has one more entry than there are bytes; a normalised stretch
        ``a:b`` comes from source bytes ``align[a]:align[b]``.
        """
        source = text.encode()
        if not source:
            return b"", np.zeros(1, np.int64)
        if not self.rules.units and not self.trim_spaces:
            own = np.frombuffer(source, np.uint8)
            width = np.where(own == 32, 3, 1)
            ends = np.repeat(np.arange(len(own)), width)
            prefix = SPACE * self.dummy_prefix
            return prefix + source.replace(b" ", SPACE), np.concatenate((np.zeros(len(prefix), np.int64), ends, [len(own)]))
        out, align, at = bytearray(), [], 0
        while at < len(source):
            found = self.rules.longest(source, at)
            if found is None:
                first = source[at]
                n = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
                found = n, source[at : at + n]
            n, new = found
            if self.trim_spaces and new.startswith(b" ") and (not out or out.endswith(b" ")):
                new = new.lstrip(b" ")
            out += new
            align += [at] * len(new)
            at += n
        end = len(source)
        if self.trim_spaces:
            kept = len(out.rstrip(b" "))
            end = align[kept] if kept < len(out) else end
            out, align = out[:kept], align[:kept]
        if not out:
            return b"", np.zeros(1, np.int64)
        spaced = np.repeat(align, np.where(np.frombuffer(bytes(out), np.uint8) == 32, 3, 1))
        prefix = SPACE * self.dummy_prefix
        return prefix + bytes(out).replace(b" ", SPACE), np.concatenate((np.full(len(prefix), align[0]), spaced, [end]))


class PieceCodec:
    """Encodes texts to ids with source positions, and decodes ids."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.model = SentencePieceProcessor(model_file=model_file)
        proto = sentencepiece_model_pb2.ModelProto.FromString(self.model.serialized_model_proto())
        spec = proto.normalizer_spec
        rules = CharacterMap(spec.precompiled_charsmap)
        self.normalize = Normalizer(rules, spec.add_dummy_prefix, spec.remove_extra_whitespaces)
        # A control id covers nothing, a byte id one byte. An unknown piece has no fixed length.
        self.lengths = np.array([{3: 0, 6: 1, 2: -1}.get(p.type, len(p.piece.encode())) for p in proto.pieces])
        space = SPACE.decode()
        self.spaces = np.array([p.piece.count(space) for p in proto.pieces])
        spans_words = any("\n" in p.piece or space in p.piece.lstrip(space) for p in proto.pieces)
        simple = not rules.units and spec.add_dummy_prefix and not spec.remove_extra_whitespaces
        self.words = WordEncoder(self._encode, self._encode_words, special=space)
        self.by_word = simple and not spans_words

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self.model.encode(texts, num_threads=1)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """A word after a line break has no space before it, so the one that encoding puts there goes."""
        return [ids[4:] if word[0] == "\n" else ids for word, ids in zip(words, self._encode(words))]

    def encode(self, texts: list[str | None]):
        """The packed ids of each text, without begin and end ids."""
        return self.words.texts(texts) if self.by_word else iter(self._encode([t or "" for t in texts]))

    def ends(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Where each piece ends in the source, in bytes; it begins where the one before ends."""
        lengths = self.lengths[ids]
        if self.by_word and SPACE.decode() not in text:  # each character stands for itself, after a space that the model puts first
            return np.maximum(np.cumsum(lengths - 2 * self.spaces[ids]) - 1, 0)
        normal, align = self.normalize(text)
        if (lengths < 0).any():
            places = np.flatnonzero(lengths)  # all but the begin and end ids
            lengths[places] = [len(p.encode()) for p in self.model.encode(text, out_type=str)]
        return align[np.minimum(np.cumsum(lengths), len(normal))]

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist())


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every whole text as pieces, and back: the id column, ``ids``, ``ends`` and ``decoded``.

    ``ids`` are packed as little-endian unsigned 32-bit integers, begin and end ids included;
    ``ends`` in the same form hold the source byte at which each of them ends. A null text
    counts as empty and has only the begin and end ids. Repeated rows stay repeated.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches):
        codec = PieceCodec(model_file)
        begin, end = (np.array([x], "<u4").tobytes() for x in (codec.model.bos_id(), codec.model.eos_id()))
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            keys, first, size = batch["id"], 0, 0
            rows: list[tuple[bytes, bytes, str]] = []
            for i, (text, packed) in enumerate(zip(texts, codec.encode(texts))):
                ids = np.frombuffer(begin + packed + end, "<u4")
                places = codec.ends(text, ids)
                rows.append((ids.tobytes(), places.astype("<u4").tobytes(), codec.decode(ids)))
                size += len(text)
                if size > 2_000_000 or i == len(texts) - 1:
                    columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.binary(), pa.binary(), pa.string()))]
                    yield pa.RecordBatch.from_arrays([keys[first : i + 1], *columns], ["id", "ids", "ends", "decoded"])
                    rows, first, size = [], i + 1, 0

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {kind}, ids binary, ends binary, decoded string").withColumnRenamed("id", id_col)
