"""Pack tokenized documents into training sequences of equal length and even cost."""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 2048
END_ID = 1
# Documents are packed in windows of about this many tokens (some 1,000 sequences).
WINDOW_TOKENS = 2_000_000
# Length at which attention costs a document as much as everything else does.
EVEN_COST_TOKENS = 4096
# Words whose ids a task remembers, some 150 MB.
CACHED_WORDS = 600_000

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space too long for the faster tokenizer's search; such a text goes to the other one.
LONG_SPACE = re.compile(r"\s{20000}")
# Marks that the vocabulary encodes as one id wherever they stand in a text.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
PACKED = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


class _IrregularSpace(Exception):
    """A text in which white space follows white space."""


class WordTokens(dict):
    """Token ids (32 bits each) of words after a single space, kept for the next time."""

    def __init__(self, encoding: tiktoken.Encoding, vocabulary: str) -> None:
        super().__init__()
        self.encoding, self.vocabulary = encoding, vocabulary

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _IrregularSpace
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self.encode(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        if LONG_SPACE.search(text):
            other = Tokenizer.from_file(os.path.splitext(self.vocabulary)[0] + ".json")
            return array("I", other.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()

    def text(self, text: str | None) -> np.ndarray:
        """The ids of a whole text.

        The vocabulary never joins what stands before a single space to what
        follows it, so words can be encoded one by one. Texts with other white
        space around their spaces are encoded whole.
        """
        first, *rest = (text or "").split(" ")
        try:
            if rest and (not first or first[-1].isspace()):
                raise _IrregularSpace
            return np.frombuffer(self.encode(first) + b"".join(map(self.__getitem__, rest)), dtype="<u4")
        except _IrregularSpace:
            return np.frombuffer(self.encode(text), dtype="<u4")


@lru_cache(maxsize=1)
def word_tokens(vocabulary: str) -> WordTokens:
    """A tokenizer from a file with a base64 token and its id in each line.

    The same vocabulary lies beside it in a file for the ``tokenizers`` library.
    """
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    name = os.path.basename(vocabulary)
    return WordTokens(tiktoken.Encoding(name, pat_str=PIECES, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS), vocabulary)


def sequence_cost(tokens: np.ndarray | int) -> np.ndarray | float:
    """Training cost of a piece: linear for the layers, quadratic for attention within it."""
    return tokens * (1 + tokens / EVEN_COST_TOKENS)


def balanced(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Assign documents to as few sequences as can hold them, at an even cost.

    Parts that fill a sequence stand alone. The rests go, longest first, to the
    cheapest sequence with enough room; one that fits nowhere is cut to fill the
    roomiest. Returns (document, start, length, sequence, offset) for each piece.
    """
    pieces, rests, sequence = [], [], 0
    for document, length in enumerate(lengths):
        full = length // capacity
        for k in range(full):
            pieces.append((document, k * capacity, capacity, sequence, 0))
            sequence += 1
        if length % capacity:
            rests.append((length % capacity, document, full * capacity))
    room = np.full(-(-sum(r[0] for r in rests) // capacity), capacity)
    cost = np.zeros(len(room))
    for length, document, start in sorted(rests, key=lambda r: (-r[0], r[1])):
        while length:
            fits = room >= length
            at = int(np.where(fits, cost, np.inf).argmin() if fits.any() else room.argmax())
            part = min(length, int(room[at]))
            pieces.append((document, start, part, sequence + at, capacity - int(room[at])))
            room[at] -= part
            cost[at] += sequence_cost(part)
            start, length = start + part, length - part
    return pieces


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Tokenize documents (doc_id, text), end each with ``end_id`` and pack them.

    Returns one row for each piece: doc_id, start (ids of its document before it),
    length, ids (little-endian, 32 bits), doc_tokens, sequence_id and offset. Each
    task packs the documents that it reads, window by window, so that no token is
    shuffled; at most one sequence's worth of padding is left in a window.
    A null or empty text is the end id alone. Equal rows are packed like others.
    Sequence ids are unique but have gaps.
    """
    def window(ids: list, tokens: list[np.ndarray], first: int) -> pd.DataFrame:
        rows = [(ids[d], start, length, tokens[d][start:start + length].tobytes(), len(tokens[d]), first + sequence, offset)
                for d, start, length, sequence, offset in balanced([len(t) for t in tokens], capacity)]
        table = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        return table.astype({"doc_id": "Int64"})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokens(vocabulary)
        end = np.array([end_id], dtype="<u4")
        next_id = TaskContext.get().partitionId() << 32
        ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids.append(doc_id)
                tokens.append(np.concatenate([tokenizer.text(text), end]))
                held += len(tokens[-1])
                if held >= WINDOW_TOKENS:
                    packed = window(ids, tokens, next_id)
                    next_id = int(packed["sequence_id"].max()) + 1
                    yield packed
                    ids, tokens, held = [], [], 0
        if ids:
            yield window(ids, tokens, next_id)

    return docs.select("doc_id", "text").mapInPandas(pack, PACKED)
