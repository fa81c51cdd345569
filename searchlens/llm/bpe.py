"""Byte-level BPE by dynamic programming over prefixes.

Under a merge-ranked vocabulary, the encoding of every prefix of a piece of text
ends in exactly one token: the one whose neighbour to the left (the last token
of the shorter prefix) it forms a valid pair with. A pair is valid when encoding
its joined bytes gives the pair back. Keeping that last token for each prefix
makes an append, or an edit, cost only the bytes behind it.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.texts import SPLIT_PATTERN, each_value, read_table, tokenizer_folder, without

PIECES = regex.compile(SPLIT_PATTERN)
# Where cutting a text before each space could cut a piece of white space.
LONG_GAP = re.compile(r"\s (?:\s|\Z)")
# Entries kept by a task: the first words and prefixes, which hold the frequent ones, stay; others are worked out again.
CACHED_WORDS = 250_000
CACHED_PREFIXES = 150_000
CACHED_PAIRS = 500_000
# Ids decoded at once.
DECODED = 1 << 16
# Longer pieces are worked through from the left.
LONG_PIECE = 200


class Vocabulary:
    """Byte strings ranked by the order in which their merges apply; the rank is the token id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # Every ending of a token, with its own rank if it is a token too, else -1.
        self.endings = {token[i:]: -1 for token in ranks for i in range(1, len(token))} | ranks
        self.pairs: dict[int, bool] = {}

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """The .tiktoken rank file at ``path``."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def last_tokens(self, data: bytes, end: int) -> list[tuple[int, int]]:
        """(start, rank) of each token that ends at ``end`` of ``data``, the longest first."""
        endings, found = self.endings, []
        for start in range(end - 1, -1, -1):
            token = endings.get(data[start:end])
            if token is None:
                break
            if token >= 0:
                found.append((start, token))
        found.reverse()
        return found

    def _merge(self, data: bytes) -> list[bytes]:
        """The definition of the encoding, for two tokens' bytes: merge the best-ranked neighbours until none is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while True:
            ranked = [(self.ranks.get(parts[i] + parts[i + 1], 1 << 62), i) for i in range(len(parts) - 1)]
            best, i = min(ranked, default=(1 << 62, 0))
            if best == 1 << 62:
                return parts
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def valid_pair(self, left: int, right: int) -> bool:
        """Whether ``left`` directly before ``right`` can stand in an encoding; remembered in ``pairs``."""
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        a, b = self.tokens[left], self.tokens[right]
        valid = self.pairs[left << 32 | right] = self._merge(a + b) == [a, b]
        return valid


class Prefixes:
    """One piece of text and the last token of each of its prefixes, found when first needed."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Extend the piece; the tokens of the prefixes so far stay as they are."""
        self.data += more
        self.last += [None] * len(more)
        if len(self.data) > LONG_PIECE:  # from the left, so that no search goes deep
            for end in range(len(self.data) - len(more) + 1, len(self.data) + 1):
                self.last_token(end)

    def last_token(self, end: int) -> int:
        """The last token of the prefix of ``end`` bytes."""
        token = self.last[end]
        if token is None:
            pairs = self.vocabulary.pairs
            for start, token in self.vocabulary.last_tokens(self.data, end):
                if start:
                    left = self.last[start]
                    if left is None:
                        left = self.last_token(start)
                    valid = pairs.get(left << 32 | token)
                    if not (self.vocabulary.valid_pair(left, token) if valid is None else valid):
                        continue
                self.last[end] = token
                return token
        return token

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in the place of bytes ``start`` to ``end``; only prefixes past ``start`` are encoded again."""
        rest = self.data[end:]
        self.data = self.data[:start]
        del self.last[start + 1 :]
        self.append(new + rest)

    def ids(self) -> list[int]:
        """The token ids of the whole piece."""
        out, end = [], len(self.data)
        while end:
            token = self.last_token(end)
            out.append(token)
            end -= len(self.vocabulary.tokens[token])
        return out[::-1]


class _Words(dict):
    """The packed ids of words: the first ones are kept, others are encoded each time."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        packed = self.encode(word)
        if len(self) < CACHED_WORDS and len(word) <= LONG_PIECE:
            self[word] = packed
        return packed


class Encoder:
    """Encodes whole texts: splits them into pieces and keeps recent words, and prefixes that words share."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._packed = {token: token.to_bytes(4, "little") for token in vocabulary.tokens}
        self._words = _Words(self._encode)
        self._prefixes: dict[bytes, tuple[int, bytes]] = {}

    def _encode_piece(self, data: bytes) -> tuple[int, bytes]:
        """The last token and all packed ids of ``data``, from those of its prefixes."""
        known, pairs = self._prefixes, self.vocabulary.pairs
        for start, token in self.vocabulary.last_tokens(data, len(data)):
            if not start:
                return token, self._packed[token]
            before = data[:start]
            prefix = known.get(before)
            if prefix is None:
                prefix = self._encode_piece(before)
                if len(known) < CACHED_PREFIXES:
                    known[before] = prefix
            valid = pairs.get(prefix[0] << 32 | token)
            if self.vocabulary.valid_pair(prefix[0], token) if valid is None else valid:
                return token, prefix[1] + self._packed[token]
        raise ValueError("the vocabulary has no token for a byte")

    def _encode(self, word: str) -> bytes:
        packed = b""
        for piece in PIECES.findall(word):
            data = piece.encode()
            if len(data) <= LONG_PIECE:
                packed += self._encode_piece(data)[1]
            else:
                packed += b"".join(map(self._packed.__getitem__, Prefixes(self.vocabulary, data).ids()))
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if LONG_GAP.search(text):
            words = PIECES.findall(text)
        else:
            # No piece spans a space that follows a letter, so words can be looked up whole.
            words = text.replace(" ", "\0 ").split("\0") if "\0" not in text else PIECES.findall(text)
        return b"".join(map(self._words.__getitem__, words))


class Decoder:
    """Turns packed ids back into bytes, gathered from one table of all tokens."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = [vocabulary.tokens.get(i, b"") for i in range(max(vocabulary.tokens, default=0) + 1)]
        self._table = np.frombuffer(b"".join(tokens), np.uint8)
        self._sizes = np.array([len(token) for token in tokens])
        self._starts = np.cumsum(self._sizes) - self._sizes

    def decode(self, packed: bytes) -> bytes:
        out = []
        for at in range(0, len(packed), 4 * DECODED):
            ids = np.frombuffer(packed[at : at + 4 * DECODED], "<u4")
            sizes = self._sizes[ids]
            ends = np.cumsum(sizes)
            places = np.arange(ends[-1]) + np.repeat(self._starts[ids] - ends + sizes, sizes)
            out.append(self._table[places].tobytes())
        return b"".join(out)


@functools.lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    return Vocabulary.load(path)


def encode_bpe(text: Column, tokenizer_dir: str | None = None, vocabulary: str = "byte_bpe_50k.tiktoken") -> Column:
    """Token ids of each whole text as packed little-endian unsigned 32-bit integers (null or empty: none)."""
    path = f"{tokenizer_folder(tokenizer_dir)}/{vocabulary}"

    def make():
        return Encoder(load_vocabulary(path)).encode

    return each_value(make, "binary", pa.binary())(F.coalesce(text, F.lit("")))


def decode_bpe(ids: Column, tokenizer_dir: str | None = None, vocabulary: str = "byte_bpe_50k.tiktoken") -> Column:
    """The bytes that packed token ids stand for (null: none)."""
    path = f"{tokenizer_folder(tokenizer_dir)}/{vocabulary}"

    def make():
        return Decoder(load_vocabulary(path)).decode

    return each_value(make, "binary", pa.binary())(F.coalesce(ids, F.lit(b"")))


def with_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` (packed) of ``text``; an input column of that name is replaced."""
    return without(docs, "token_ids").withColumn("token_ids", encode_bpe(docs["text"], tokenizer_dir))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number and digest of its tokens, and the digest of the bytes they decode to."""
    docs = with_tokens(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decode_bpe(F.col("token_ids")), 256).alias("decoded_sha256"),
    )
