"""Secret scan: credential patterns plus a token-efficiency test for random strings.

A tokenizer vocabulary learned on ordinary text spends few tokens on words and
many on random characters. A long run of key-like characters that gets less
than ``MAX_CHARS_PER_TOKEN`` characters per token is therefore reported as
``random``, unless it is a known digest or an identifier.
"""

from __future__ import annotations

import base64
import functools
import re

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.texts import SPLIT_PATTERN, each_value, read_table, tokenizer_folder, without

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

# Runs long enough for the ratio to mean something.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
MAX_CHARS_PER_TOKEN = 2.0
# MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 in hexadecimal; UUIDs; plain
# numbers; and names: two or more words joined by _ or -, with an optional number behind each.
KNOWN = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[0-9_=+/-]+"
    r"|[_-]*(?:[A-Z]?[a-z]+|[A-Z]+)[0-9]{0,4}(?:[_/-]+(?:[A-Z]?[a-z]+|[A-Z]+)?[0-9]{0,4})+)"
)

# What a removed credential leaves behind; no pattern above matches it.
MASK = "[removed]"

SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
SPANS_DDL = "array<struct<start:int,kind:int,end:int>>"


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> tiktoken.Encoding:
    """The .tiktoken rank file at ``path``, without special tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def looks_random(run: str, encoding: tiktoken.Encoding) -> bool:
    """Whether ``run`` gets too few characters per token and is no known digest or identifier."""
    if KNOWN.fullmatch(run):
        return False
    return len(run) < MAX_CHARS_PER_TOKEN * len(encoding.encode_ordinary(run))


def spans_of(text: str, encoding: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """(start, index into KINDS, end) of each secret, in order."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found += [(m.start(), 3, m.end()) for m in CANDIDATE.finditer(text) if looks_random(m[0], encoding)]
    return sorted(found)


def secret_spans(text: Column, tokenizer_dir: str | None = None) -> Column:
    """All secrets of each text: an array of (start, kind, end) in order.

    Offsets are code points, ``end`` is exclusive and ``kind`` is an index into
    :data:`KINDS`. Kinds may overlap. A null or empty text has none.
    """
    path = f"{tokenizer_folder(tokenizer_dir)}/byte_bpe_50k.tiktoken"

    def make():
        encoding = vocabulary(path)
        return lambda value: [dict(zip(("start", "kind", "end"), s)) for s in spans_of(value, encoding)]

    return each_value(make, SPANS_DDL, SPANS)(F.coalesce(text, F.lit("")))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def scan_secrets(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with ``secrets``, the spans found in ``text``; an input column of that name is replaced."""
    return without(docs, "secrets").withColumn("secrets", secret_spans(docs["text"], tokenizer_dir))


def mask_credentials(text: Column) -> Column:
    """``text`` with :data:`MASK` in the place of what the three credential patterns find; the name before a value stays."""
    named = r"""(?i)((?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)[A-Za-z0-9+/_.=-]{6,}"""
    text = F.regexp_replace(text, named, f"$1{MASK}")
    return F.regexp_replace(text, "AKIA[A-Z0-9]{16,}|[0-9a-f]{24,}", MASK)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each kind its whole text holds, and where.

    ``base_sha256`` is the digest of the listed spans of the three credential
    patterns; ``spans`` lists those and the random strings. A document without
    secrets gets zeros, the digest of an empty list and an empty list.
    """
    docs = scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return docs.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
        count(3).alias("n_random"),
    )
