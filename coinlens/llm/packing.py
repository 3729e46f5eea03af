"""Packing tokenised documents into training sequences of one length.

Every document becomes the ids of its tokens and an end mark. Full sequences are cut off a long
document first; what remains of it is placed whole. It goes into one of the partly filled
sequences, or into a new one: where it leaves the sum of the squared counts of sequences at each
fill level smallest. That keeps the levels evenly used, so that documents of any length
soon find a sequence that they complete.

Each task packs the documents it reads. At its end, and whenever too many sequences are
open, the emptiest sequences are cut up to complete the fullest ones. The last one is
cut into powers of two, which need no padding. So nothing but whole sequences and a few shorter
ones at the end of each task are left, and a task holds a bounded number of sequences.

A missing text counts as empty and has only its end mark. Repeated rows are packed like others.
Marks such as ``<|endoftext|>`` in a text give the id that the tokenizer has for them.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coinlens.llm.staging import table
from coinlens.llm.text import utf8

LENGTH = 2048
END = 1
MOST_OPEN = 4096
_MOST_KNOWN = 1_500_000  # words, and pieces of words, that a process remembers

_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def _as_bytes(ids: list[int]) -> bytes:
    found = array("I", ids)
    if sys.byteorder == "big":
        found.byteswap()
    return found.tobytes()


class _Pieces(dict):
    """The token ids, as bytes, of the pieces that a tokenizer divides words into."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenize = tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _MOST_KNOWN:
            self.clear()
        self[piece] = found = _as_bytes([token.id for token in self.tokenize(piece)])
        return found


class _Words(dict):
    """The token ids, as bytes, of words between blanks; each is tokenised when first met.

    No token reaches across a blank, so a text has the ids of its words one after the other.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.normalize = self.tokenizer.normalizer.normalize_str
        self.divide = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.pieces = _Pieces(self.tokenizer)
        marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Most tokenizers leave small letters alone, which saves two steps for plain words.
        self.keeps_letters = self.divide(self.normalize(ascii_lowercase)) == [
            (ascii_lowercase, (0, len(ascii_lowercase)))]
        self.has_mark = re.compile("|".join(map(re.escape, marks)) or "(?!)").search

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _MOST_KNOWN:
            self.clear()
        text = word.decode()
        if self.has_mark(text):
            found = _as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        elif self.keeps_letters and word.isalpha() and word.islower():
            found = self.pieces[text]
        else:
            found = b"".join([self.pieces[piece] for piece, _ in self.divide(self.normalize(text))])
        self[word] = found
        return found


@lru_cache(maxsize=1)
def _words(definition: str) -> _Words:
    return _Words(definition)


class _Packer:
    """Places pieces (doc_id, start, ids, doc_tokens) into sequences; ids are bytes."""

    def __init__(self, first_id: int, length: int):
        self.length, self.next_id = length, first_id
        self.open = [[] for _ in range(length)]  # by fill level, lists of pieces
        self.counts = np.zeros(2 * length + 1, np.int64)  # beyond the length: never chosen
        self.n_open = 0
        self.rows = []

    def close(self, pieces: list) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            n = len(ids) // 4
            self.rows.append((doc_id, start, n, ids, doc_tokens, self.next_id, offset))
            offset += n
        self.next_id += 1

    def add(self, doc_id, ids: bytes) -> None:
        total, full = len(ids) // 4, 4 * self.length
        cut = len(ids) - len(ids) % full
        for at in range(0, cut, full):
            self.close([(doc_id, at // 4, ids[at:at + full], total)])
        if cut < len(ids):
            self.place((doc_id, cut // 4, ids[cut:], total))

    def place(self, piece: tuple) -> None:
        size, counts = len(piece[2]) // 4, self.counts
        levels = self.length - size + 1
        # A sequence that moves from one level to another changes the sum of squares by twice
        # this. Neither new nor full sequences count.
        change = counts[size:size + levels] - counts[:levels] + 1.0
        change[0] -= 0.5
        change[-1] -= 0.5
        change[1:][counts[1:levels] == 0] = np.inf
        level = levels - 1 - int(np.argmin(change[::-1]))
        pieces = []
        if level:
            pieces = self.open[level].pop()
            counts[level] -= 1
            self.n_open -= 1
        pieces.append(piece)
        if level + size == self.length:
            self.close(pieces)
            return
        self.open[level + size].append(pieces)
        counts[level + size] += 1
        self.n_open += 1
        if self.n_open > MOST_OPEN:
            self.complete()

    def complete(self) -> None:
        """Complete the fullest open sequences with pieces of the emptiest; one stays open."""
        waiting = [(level, pieces) for level in range(1, self.length)
                   for pieces in self.open[level]]
        self.open, self.n_open = [[] for _ in range(self.length)], 0
        self.counts[:] = 0
        spare = []
        first, last = 0, len(waiting) - 1
        while first <= last:
            level, pieces = waiting[last]
            last -= 1
            while level < self.length and (spare or first <= last):
                if not spare:
                    spare = waiting[first][1]
                    first += 1
                doc_id, start, ids, total = spare.pop()
                cut = 4 * (self.length - level)
                pieces.append((doc_id, start, ids[:cut], total))
                level += len(pieces[-1][2]) // 4
                if len(ids) > cut:
                    spare.append((doc_id, start + cut // 4, ids[cut:], total))
            if level == self.length:
                self.close(pieces)
            else:
                self.keep(level, pieces)
        if spare:
            self.keep(sum(len(p[2]) for p in spare) // 4, spare)

    def keep(self, level: int, pieces: list) -> None:
        self.open[level].append(pieces)
        self.counts[level] += 1
        self.n_open += 1

    def finish(self) -> None:
        while self.n_open > 1:
            self.complete()
        pieces = [piece for level in self.open for pieces in level for piece in pieces]
        left = sum(len(p[2]) for p in pieces) // 4
        while left:
            size, taken = 1 << left.bit_length() - 1, []
            left -= size
            while size:
                doc_id, start, ids, total = pieces.pop(0)
                taken.append((doc_id, start, ids[:4 * size], total))
                if len(ids) > 4 * size:
                    pieces.insert(0, (doc_id, start + size, ids[4 * size:], total))
                size -= len(taken[-1][2]) // 4
            self.close(taken)


def packed(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """The pieces of the documents (doc_id, text) and where each lies.

    Per piece: doc_id, start (ids of the document before it), length, ids (32-bit little-endian
    numbers), doc_tokens (of the whole document with its end mark), sequence_id and offset in
    that sequence. ``tokenizer`` is the path of a definition for the library tokenizers whose
    tokens never reach across blanks. A rerun over the same files packs alike.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    mark = _as_bytes([end])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(definition.value)
        packer = _Packer(TaskContext.get().partitionId() << 40, length)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = b"".join(map(words.__getitem__, text.as_py().split()))
                packer.add(doc_id.as_py(), ids + mark)
                if len(packer.rows) >= 1000:
                    yield rows(packer)
        packer.finish()
        yield rows(packer)

    def rows(packer: _Packer) -> pa.RecordBatch:
        columns = list(zip(*packer.rows)) or [[]] * len(_SCHEMA)
        packer.rows = []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)

    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences, ready for training: sequence_id, length and ids (binary)."""
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces")).select(
            "sequence_id", "length", F.aggregate("pieces", F.lit(b""), lambda joined, piece:
                                                 F.concat(joined, piece["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of the documents lies, with a checksum of its token ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packed(table(spark, data_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
