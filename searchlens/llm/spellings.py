"""Spelling variants of the words of a corpus: each word beside the more common word one edit away.

All words form a trie, held as a table of edges from each beginning of a word to
the next letter. A frontier of states (word, position, node, edits) walks down
that trie, one letter a level, joined with the edges: a state goes on with the
word's own next letter, or spends its one edit on another letter or on leaving
one out. Where a state with its edit spent arrives at the end of a word, the two
words are neighbours. A node above a single word is compared with it at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.texts import each_value, read_table
from searchlens.session import job_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = "[a-zÀ-ÿ]+"
MIN_CHARS = 5
MIN_COUNT = 3
# A word's form is this many times as common as the word.
FACTOR = 2
# One word in so many of a document loses a letter, chosen by its checksum.
SLIP = 97
# Words up to this length are in the trie; the levels of a walk are bounded by it.
TRIE_CHARS = 32
# Levels with so few different beginnings that their edges fit every task: at most 127, then 127 x 127.
_SMALL_LEVELS = 2


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def word_counts(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the words with at least ``min_chars`` letters and ``min_count`` occurrences in ``docs``.

    Words are runs of Latin letters with A-Z folded. Made-up slips are part of
    the count: a word whose checksum with the document's id is a multiple of
    ``SLIP`` loses one letter in that document. A null text has no words.
    """
    run = F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(WORD), F.lit(0)))
    check = F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), F.col("run")).cast("binary"))
    at = F.pmod("check", F.length("run")).cast("int")
    slipped = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    return (
        docs.select("doc_id", run.alias("run"))
        .where(F.length("run") >= min_chars)
        .withColumn("check", check)
        .select(F.when(F.col("check") % SLIP == 0, slipped).otherwise(F.col("run")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.length("word") >= min_chars) & (F.col("n") >= min_count))
    )


def trie_edges(words: DataFrame) -> DataFrame:
    """(level, node, letter, below, ends, only, follow): from each beginning of a word to every letter behind it.

    ``below`` is the number of words behind the letter and ``only`` one of them;
    ``ends`` is the word that the letter completes, if any, and ``follow`` has the
    letters that come next.
    """
    level = F.explode(F.sequence(F.lit(0), F.length("word") - 1))
    return (
        words.select("word", level.alias("level"))
        .groupBy(
            "level",
            F.substring("word", F.lit(1), F.col("level")).alias("node"),
            F.substring("word", F.col("level") + 1, F.lit(1)).alias("letter"),
        )
        .agg(
            F.count(F.lit(1)).alias("below"),
            F.max(F.when(F.length("word") == F.col("level") + 1, F.col("word"))).alias("ends"),
            F.min("word").alias("only"),
            F.array_join(F.collect_set(F.substring("word", F.col("level") + 2, F.lit(1))), "").alias("follow"),
        )
    )


def _letter(position: Column) -> Column:
    return F.substring("word", position + 1, F.lit(1))


def _step(frontier: DataFrame, edges: DataFrame, small: bool) -> DataFrame:
    """The states one letter further down the trie; ``near`` is the neighbour that a state has arrived at."""
    position, letter, own = F.col("position"), F.col("letter"), _letter(F.col("position"))
    edges = F.broadcast(edges) if small else edges

    def moved(by: int, edits: int) -> Column:
        return F.struct((position + by).alias("position"), F.lit(edits).alias("edits"))

    # Of two words that differ in one letter, only the one with the smaller letter finds the other; of
    # equal letters in a row, only the last is left out.
    skipped = (own != _letter(position + 1)) & (letter == _letter(position + 1))
    ways = F.array(F.when(letter == own, moved(1, 0)), F.when(letter > own, moved(1, 1)), F.when(skipped, moved(2, 1)))
    unspent = (
        frontier.where("edits = 0")
        .join(edges, "node")
        .select("word", "node", "letter", "below", "ends", "only", "follow", F.inline(F.filter(ways, lambda way: way.isNotNull())))
    )
    spent = (
        frontier.where("edits = 1")
        .withColumn("letter", own)
        .join(edges, ["node", "letter"])
        .select("word", "node", "letter", "below", "ends", "only", "follow", (position + 1).alias("position"), "edits")
    )
    length, node = F.length("word"), F.concat("node", "letter")
    rest = F.substring("word", position + 1, length)
    ended = F.when((position == length) & (F.col("edits") == 1) | (position == length - 1) & (F.col("edits") == 0), F.col("ends"))
    alone = F.when((F.col("edits") == 1) & (F.concat(node, rest) == F.col("only")), F.col("only"))
    # A state without an edit left needs its next letter.
    leads_on = (F.col("edits") == 0) | (F.instr(F.col("follow"), own) > 0)
    return unspent.union(spent).select(
        "word",
        "position",
        node.alias("node"),
        "edits",
        F.when((F.col("below") == 1) & (F.col("edits") == 1), alone).otherwise(ended).alias("near"),
        ((F.col("below") > 1) & (position < length) & leads_on).alias("open"),
    ).where("open or near is not null")


def trie_neighbours(words: DataFrame, folder: str) -> DataFrame:
    """(word, near), once for each pair of ``words`` that one inserted, deleted or replaced letter tells apart.

    ``folder`` takes the states of each level, so that no level is walked twice.
    """
    edges = _stored(trie_edges(words), f"{folder}/edges")
    frontier = words.select("word", F.lit(0).alias("position"), F.lit("").alias("node"), F.lit(0).alias("edits"))
    found = frontier.select("word", F.col("node").alias("near")).limit(0)
    level = 0
    while not frontier.isEmpty():
        states = _step(frontier, edges.where(F.col("level") == level).drop("level"), level < _SMALL_LEVELS)
        states = _stored(states, f"{folder}/level={level}")
        found = found.union(states.where("near is not null").select("word", "near"))
        frontier = states.where("open").select("word", "position", "node", "edits")
        level += 1
    return found


def deletion_hashes(word: str) -> list[int]:
    """A hash of the whole word, then of the word without its first, second, ... letter; equal for equal texts."""
    letters = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64)
    base = 0x9E3779B97F4A7C15
    powers = np.cumprod(np.full(len(letters), base, np.uint64))
    terms = letters * powers
    before = np.cumsum(terms)
    behind = (before[-1] - before) * np.uint64(pow(base, -1, 1 << 64))
    return [int(h) for h in np.concatenate([before[-1:], before - terms + behind]).view(np.int64)]


def long_neighbours(words: DataFrame) -> DataFrame:
    """As :func:`trie_neighbours`, for words too long for a trie: they meet where the same letters are left."""
    hashes = each_value(lambda: deletion_hashes, "array<bigint>", pa.list_(pa.int64()))
    # The rows of each deletion carry a number, not the word.
    words = words.select(F.xxhash64("word").alias("id"), "word")
    keyed = words.select("id", F.length("word").alias("chars"), F.posexplode(hashes(F.col("word"))).alias("at", "hash"))
    whole = keyed.where("at = 0").select(F.col("id").alias("near_id"), (F.col("chars") + 1).alias("chars"), "hash")
    cut = keyed.where("at > 0")
    replaced = cut.join(cut.withColumnRenamed("id", "near_id"), ["chars", "at", "hash"]).where("id < near_id")
    met = cut.join(whole, ["chars", "hash"]).select("id", "near_id").union(replaced.select("id", "near_id")).distinct()
    near = words.select(F.col("id").alias("near_id"), F.col("word").alias("near"))
    return met.join(words, "id").join(near, "near_id").where(F.levenshtein("word", "near", 1) == 1).select(
        F.least("word", "near").alias("word"), F.greatest("word", "near").alias("near")
    )


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """(word, root): the last form that following ``forms`` (word, form) leads to. Each round doubles the steps taken."""
    roots, turn = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), 0
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = _stored(
            roots.join(further, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            f"{folder}/turn={turn}",
        )
        turn += 1
    return roots.select("word", "root")


def group_spellings(words: DataFrame, factor: int = FACTOR) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for ``words`` (word, n), each word once.

    ``form`` is the most common word one edit away, in code-point order among
    equals, if it is ``factor`` times as common as the word; ``root`` the last
    form that following forms leads to. A word without neighbours has no form
    and is its own root.
    """
    if factor < 2:
        raise ValueError("factor must be at least 2, or forms could lead in circles")
    folder = job_folder(words.sparkSession, "spellings")
    words = _stored(words, f"{folder}/words")
    pairs = trie_neighbours(words.where(F.length("word") <= TRIE_CHARS), f"{folder}/trie")
    long = words.where(F.length("word") >= TRIE_CHARS)
    if not long.isEmpty():
        in_order = pairs.select(F.least("word", "near").alias("word"), F.greatest("word", "near").alias("near"))
        pairs = in_order.union(long_neighbours(long)).distinct()
    both = pairs.union(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = (
        both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    )
    common = -F.col("best.less") >= factor * F.col("n")
    formed = _stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(common, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        ),
        f"{folder}/forms",
    )
    roots = _roots(formed.where("form is not null"), f"{folder}/roots")
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_report(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents with the common form that each is probably a variant of."""
    return group_spellings(word_counts(read_table(spark, folder, "documents")))
