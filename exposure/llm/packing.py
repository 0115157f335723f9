"""Packing of tokenised documents into fixed training windows.

Sum-of-squares online packing: an array counts the partially filled windows at each
fill level, and a document goes to the level that minimises the sum of the squared
counts. That keeps every level in short supply, so fitting gaps stay available. Each
partition packs its own documents. When a partition ends, its open windows are filled
up from one another, and what is left is cut into power-of-two lengths, which need no
padding.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure.llm.batches import limit_batches

#: How the vocabulary's byte pairs see a text: contractions, words, numbers, signs, blanks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: The splitter steps back over blanks and runs out of memory on far longer runs than this.
LONG_BLANKS = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}")
END_OF_DOCUMENT = 1
MAX_OPEN = 1024
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def tokenizer(ranks: bytes):
    """A function text -> token ids: the byte-level BPE of a rank file."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    words = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=SPECIAL_TOKENS)
    blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=merges, special_tokens={})

    def encode(text: str) -> list[int]:
        ids, at = [], 0
        for run in LONG_BLANKS.finditer(text):
            # The last blank of a run belongs to the word behind it.
            alone = run.end() == len(text) or text.startswith(tuple(SPECIAL_TOKENS), run.end())
            end = run.end() if alone else run.end() - 1
            ids += words.encode(text[at:run.start()], allowed_special="all") + blanks.encode(text[run.start():end])
            at = end
        return ids + words.encode(text[at:], allowed_special="all")

    return encode


class WindowPacker:
    """Packs documents one after another; closed windows are handed to ``emit``.

    A piece is (doc_id, start, ids, doc_tokens); ``emit(sequence, pieces)`` gets the
    pieces of a window in order.
    """

    def __init__(self, size: int, emit):
        self.size, self.emit = size, emit
        self.levels = np.zeros(size + 1, dtype=np.int64)
        self.open: dict[int, list[list]] = {}
        self.sequences = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        """Whole windows are cut off the front; the rest is placed by the level array."""
        whole = len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            self._close([(doc_id, start, ids[start:start + self.size], len(ids))])
        if whole < len(ids):
            self._place((doc_id, whole, ids[whole:].copy(), len(ids)))

    def _place(self, piece: tuple) -> None:
        n, size, levels = len(piece[2]), self.size, self.levels
        # Change of the sum of squares when a window of each fill level takes the piece.
        change = 2 * levels[n:] + 1
        change[-1] = 0
        change[1:] += 1 - 2 * levels[1:size + 1 - n]
        change[1:][levels[1:size + 1 - n] == 0] = np.iinfo(np.int64).max
        level = len(change) - 1 - int(change[::-1].argmin())
        if level:
            window = self.open[level].pop()
            levels[level] -= 1
        else:
            window = []
        window.append(piece)
        if level + n == size:
            self._close(window)
            return
        self.open.setdefault(level + n, []).append(window)
        levels[level + n] += 1
        if levels.sum() > MAX_OPEN:
            self.flush(last=False)

    def _close(self, window: list) -> None:
        self.emit(self.sequences, window)
        self.sequences += 1

    def flush(self, last: bool = True) -> None:
        """Fill the fullest open windows with cuts of the emptiest ones and close them."""
        windows = [w for level in sorted(self.open, reverse=True) for w in self.open[level]]
        self.open, self.levels[:] = {}, 0
        pieces = [piece for window in windows for piece in window]
        window, free = [], self.size
        left = sum(len(p[2]) for p in pieces)
        for doc_id, start, ids, total in pieces:
            while len(ids):
                if not window:
                    if left < self.size and not last:
                        free = self.size
                    elif left < self.size:
                        free = 1 << (left.bit_length() - 1)
                cut = ids[:free]
                window.append((doc_id, start, cut, total))
                ids, start, free, left = ids[len(cut):], start + len(cut), free - len(cut), left - len(cut)
                if not free:
                    self._close(window)
                    window, free = [], self.size
        if window:
            level = sum(len(p[2]) for p in window)
            self.open[level] = [window]
            self.levels[level] = 1


def pack(docs: DataFrame, ranks_file: str | None = None, size: int = 2048, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Pieces (doc_id, start, length, doc_tokens, sequence_id, offset, ids) of all documents.

    Each document's tokens, with a closing id 1, lie in one or more pieces; ``ids`` holds a
    piece's tokens as little-endian 32-bit numbers. ``offset`` is the place in the
    sequence. A null or empty text is the closing id alone. Sequences hold ``size``
    tokens, but for a few per partition whose lengths are powers of two.

    ``ranks_file`` defaults to byte_bpe_50k.tiktoken in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, first = tokenizer(ranks.value), TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def emit(sequence: int, pieces: list) -> None:
            offset = 0
            for doc_id, start, ids, total in pieces:
                rows.append((doc_id, start, len(ids), total, first + sequence, offset, ids.tobytes()))
                offset += len(ids)

        def take() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            rows.clear()
            return out.astype({"doc_id": "Int64"})

        packer = WindowPacker(size, emit)
        for batch in batches:
            for doc_id, text in zip(batch["id"].astype("Int64"), batch["text"], strict=True):
                ids = encode(text or "")
                ids.append(END_OF_DOCUMENT)
                packer.add(doc_id, np.array(ids, dtype="<u4"))
            yield take()
        packer.flush()
        yield take()

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(run, PIECES)
