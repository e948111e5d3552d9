"""Exact SentencePiece BPE encoding and decoding by backtracking.

Merge-type BPE is defined by merging the best-ranked adjacent pair until none is left. The
same pieces come out of a left-to-right search: take the longest piece that matches at the
current position, keep it if it is compatible with the piece before it (merging their joined
text again gives back exactly the two), otherwise try the next shorter match, and go back one
piece when none fits. A bit field of positions that are known to fail keeps this linear.

No piece holds a space mark after another character, so a text falls apart into words that
are encoded once and then looked up, by encoding and by digests alike. Runs of space marks, whose pieces all have the
same rank, are merged directly.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.wordhash import list_column

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
# Encoded words are kept in two tables of this size; when the newer is full it replaces the older.
CACHED_WORDS = 200_000


def _replace_one_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("replace_one_byte", _replace_one_byte)


class PieceCodec:
    """Encoder and decoder for one BPE model with byte fallback and identity normalization."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.rank: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.surface: list[bytes] = []
        self.byte_ids: dict[int, int] = {}
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.surface.append(bytes([int(piece[1:-1], 16)]))
            elif library.is_control(i):
                self.surface.append(b"")
            elif library.is_unknown(i):
                self.surface.append(" ⁇ ".encode())
            else:
                self.ids[piece] = i
                self.rank[piece] = -library.get_score(i)
                self.surface.append(piece.replace(SPACE, " ").encode())
        self.matcher = ahocorasick.Automaton()
        self.shorter: dict[str, str | None] = {}
        # Pieces that merging never produces cannot be part of an encoding.
        for piece in self.ids:
            if len(piece) == 1 or (piece.strip(SPACE) and self._merge(piece) == [piece]):
                self.matcher.add_word(piece, piece)
        self.matcher.make_automaton()
        self.compatible = lru_cache(maxsize=1 << 20)(self._compatible)
        self.foreign = re.compile("[^" + re.escape("".join(p for p in self.ids if len(p) == 1)) + "]")
        self.words: dict[str, tuple[int, str, bytes]] = {}
        self.older: dict[str, tuple[int, str, bytes]] = {}

    def _merge(self, text: str) -> list[str]:
        """Pieces of ``text`` by merging the best-ranked pair, leftmost first, until none is left."""
        parts: list[str | None] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (joined := parts[left] + parts[right]) in self.rank:
                heapq.heappush(queue, (self.rank[joined], left, right, joined))

        for k in range(len(parts) - 1):
            offer(k, k + 1)
        while queue:
            _, left, right, joined = heapq.heappop(queue)
            if parts[left] is None or parts[right] is None or after[left] != right or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in parts if p is not None]

    def _compatible(self, left: str, right: str) -> bool:
        joined = left + right
        return joined not in self.rank and self._merge(joined) == [left, right]

    def _known(self, text: str) -> list[str]:
        """Pieces of a text whose characters are all pieces themselves."""
        longest, compatible, end = self.matcher.iter_long, self.compatible, len(text)
        failed = bytearray(end + 1)
        pieces: list[str] = []
        at = 0
        while at < end:
            piece: str | None = next(longest(text, at))[1]
            while True:
                while piece is not None and (failed[at + len(piece)] or (pieces and not compatible(pieces[-1], piece))):
                    piece = self._next_shorter(piece)
                if piece is not None:
                    break
                failed[at] = 1
                last = pieces.pop()
                at -= len(last)
                piece = self._next_shorter(last)
            pieces.append(piece)
            at += len(piece)
        return pieces

    def _next_shorter(self, piece: str) -> str | None:
        """The longest piece that ``piece`` begins with and that is shorter."""
        if piece not in self.shorter:
            self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.matcher), None)
        return self.shorter[piece]

    def encode_word(self, word: str) -> list[int]:
        """Ids of a run of space marks followed by other characters."""
        ids: list[int] = []
        spaces = len(word) - len(word.lstrip(SPACE))
        text = word[max(spaces - 1, 0):]
        run = max(spaces - 1, 0)
        known: list[str] = []
        start = 0
        for other in self.foreign.finditer(text):
            if other.start() > start:
                known += self._known(text[start:other.start()])
            known.append(other.group())
            start = other.end()
        if start < len(text):
            known += self._known(text[start:])
        if spaces and known[0] == SPACE:
            run, known = run + 1, known[1:]
        if run:
            ids += [self.ids[p] for p in self._merge(SPACE * run)]
        for piece in known:
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.byte_ids[b] for b in piece.encode()]
        return ids

    def _look_up(self, text: str) -> list[tuple[int, str, bytes]]:
        """For each word of a text the number of its ids, the ids joined by commas, and the bytes they stand for."""
        words, found = self.words, []
        for word in WORD.findall((SPACE + text).replace(" ", SPACE)) if text else []:
            known = words.get(word)
            if known is None:
                known = self.older.get(word)
                if known is None:
                    ids = self.encode_word(word)
                    known = (len(ids), ",".join(map(str, ids)), b"".join([self.surface[i] for i in ids]))
                if len(word) <= 64:
                    if len(words) >= CACHED_WORDS:
                        self.older, self.words = words, {}
                        words = self.words
                    words[word] = known
            found.append(known)
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of a text, without begin or end ids."""
        return self.id_array(text).tolist()

    def id_array(self, text: str) -> np.ndarray:
        written = ",".join([known[1] for known in self._look_up(text)])
        return np.fromstring(written, dtype=np.int32, sep=",") if written else np.zeros(0, np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """Text of ids; bytes that are not UTF-8 become one replacement character each."""
        return self._text(b"".join(self.surface[i] for i in ids))

    @staticmethod
    def _text(surface: bytes) -> str:
        return surface.removeprefix(b" ").decode("utf-8", "replace_one_byte")

    def digest(self, text: str) -> tuple[int, str, str]:
        """Number of ids, SHA-256 of the ids joined by commas, SHA-256 of the decoded text."""
        found = self._look_up(text)
        count, written = sum(known[0] for known in found), ",".join([known[1] for known in found])
        decoded = self._text(b"".join([known[2] for known in found]))
        return (count, hashlib.sha256(written.encode()).hexdigest(),
                hashlib.sha256(decoded.encode()).hexdigest())


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec per Python worker and model."""
    return PieceCodec(model)


def model_bytes(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model: bytes, text_column: str = "text") -> DataFrame:
    """Add ``ids`` (array of int) to the documents; null texts count as empty."""
    schema = docs.withColumn("ids", F.array(F.lit(0))).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = codec(model)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_column)).to_pylist()
            found = [at.id_array(t or "") for t in texts]
            ids = list_column(np.concatenate([np.zeros(0, np.int32), *found]), np.array([len(f) for f in found], np.int64), pa.int32())
            kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n != "ids"]
            yield pa.RecordBatch.from_arrays([*[c for _, c in kept], ids], names=[*[n for n, _ in kept], "ids"])

    columns = [c for c in docs.columns if c != "ids"]
    order = [f for f in schema.fields if f.name != "ids"] + [schema["ids"]]
    return docs.select(*columns).mapInArrow(encode, type(schema)(order))


def piece_digests(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (id, n_tokens, ids_sha256, decoded_sha256), one per document.

    The ids are those of the sentencepiece library's ``encode``, the decoded text that of its
    ``decode``. Null texts count as empty; ids may be null or repeat; extra columns are ignored.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = codec(model)
        for batch in batches:
            rows = [at.digest(t or "") for t in batch.column(1).to_pylist()]
            counts, ids, texts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                names=[id_column, "n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.select(F.col(id_column).cast("long").alias(id_column), F.col(text_column).cast("string").alias("_text"))
            .mapInArrow(digests, f"`{id_column}` long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def document_pieces(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    model = model_bytes(os.path.join(folder, "piece_bpe_32k.model"))
    return piece_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), model)
