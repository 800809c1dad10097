"""Phrase collocations: a sample proposes frequent phrases, and full passes count them exactly.

Counting every sequence of words in a large corpus would shuffle mostly
phrases that occur once.  A phrase can only be frequent if its parts are, so a
sample of the documents is mined first.  A full pass then counts
what the sample proposed together with its negative border: phrases that were
not proposed although all their parts were.  Where a phrase of the border
turns out frequent, the phrases that it is a part of are counted in a further
pass, until no such phrase is left.  The counts are therefore exact whatever the sample was.

What has been proposed is held in a bit filter.  It never denies a proposed phrase,
and a false alarm only lets a phrase be counted that need not be.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.texts import raw, slices
from eventlens.session import saved

STOPS = b".,;:!?\n\x0b\x0c\r"  # phrases don't reach across these
#: Stops become full stops, tabs become spaces, A-Z become lower case.
PLAIN = bytes(ord(".") if b in STOPS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
PRIME, FACTOR = (1 << 31) - 1, 536_870_909
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 28  # of the filter: up to 32 MB; a fuller one lets more be counted, never less
BYTES_PER_BIT = 32  # of text; about one phrase in 500 bytes is frequent


def _places(words: Column, lang: Column) -> Column:
    """The filter hash of a phrase, as :func:`count_phrases` computes it."""
    def step(held: Column, word: Column) -> Column:
        return (held * FACTOR + F.crc32(word.cast("binary"))) % PRIME

    return F.aggregate(words, F.crc32(lang.cast("binary")) % PRIME, step)


def _filled(phrases: DataFrame, bits: int) -> np.ndarray:
    """A filter of ``bits`` bits with the phrases of a (lang, phrase) table set; bits are gathered on the cluster."""
    at = _places(F.split(F.col("phrase").cast("string"), " "), F.col("lang")) % bits
    words = (phrases.select(at.alias("at")).groupBy(F.shiftright("at", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("mask")).toArrow())
    held = np.zeros(-(-bits // 64), np.int64)
    held[words.column("word").to_numpy()] = words.column("mask").to_numpy()
    return held


def count_phrases(text: bytes, lang: str, longest: int, known: np.ndarray, before: np.ndarray | None,
                  bits: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Phrases of a lower-cased text with their numbers of occurrences, shortest first.

    Without ``before`` those are the empty phrase (which occurs once per word), all words and the longer phrases whose
    parts the filter ``known`` holds; with it, only longer ones that a pass with ``before`` did not count.
    """
    index = defaultdict(count().__next__)
    index[b"."]  # number 0: between pieces
    ids = np.fromiter(map(index.__getitem__, text.replace(b".", b" . ").split()), np.int64)
    words = pa.array(list(index), pa.binary())
    own = np.fromiter(map(crc32, index), np.int64)[ids]

    def holds(bit_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        at = hashes % bits
        return bit_filter[at >> 6] >> (at & 63) & 1 > 0

    if before is None:
        n = np.bincount(ids, minlength=1)
        yield pa.array([b""], pa.binary()), np.array([n[1:].sum()])
        yield words[1:], n[1:]
    at = np.flatnonzero(ids)  # where phrases of the current length start
    counted = np.ones(len(at), bool)  # whether the pass with ``before`` came as far as these phrases
    hashes = (crc32(lang.encode()) % PRIME * FACTOR + own[at]) % PRIME
    for length in range(2, longest + 1):
        # A longer phrase is two shorter ones that start at neighbouring places.
        at_known = holds(known, hashes)
        mine, old = np.zeros(len(ids) + 1, bool), np.zeros(len(ids) + 1, bool)
        mine[at] = at_known
        if before is not None:
            # The filter alone can't tell: a false alarm holds phrases whose own parts it lacked.
            old[at] = counted & holds(before, hashes)
        stays, counted = mine[at] & mine[at + 1], old[at] & old[at + 1]
        new = at[stays & ~counted]
        hashes, at, counted = hashes[stays], at[stays], counted[stays]
        hashes = (hashes * FACTOR + own[at + length - 1]) % PRIME
        key = ids[new]
        for k in range(1, length):
            key = (np.unique(key, return_inverse=True)[1] if k > 1 else key) * len(words) + ids[new + k]
        _, first, n = np.unique(key, return_index=True, return_counts=True)
        yield pc.binary_join_element_wise(*(words.take(pa.array(ids[new[first] + k])) for k in range(length)), b" "), n


def _pieces(texts: list[bytes], most_bytes: int = 4 << 20) -> Iterator[bytes]:
    """The texts as lower-cased blocks of about ``most_bytes``, cut between pieces only."""
    whole, start = b".".join(texts).translate(PLAIN), 0
    while len(whole) - start > most_bytes:
        cut = whole.rfind(b".", start, start + most_bytes)
        cut = cut if cut > start else whole.find(b".", start + most_bytes)
        if cut < 0:
            break
        yield whole[start:cut]
        start = cut
    yield whole[start:]


def _counted(docs: DataFrame, least: int, longest: int, known: np.ndarray, before: np.ndarray | None, bits: int) -> DataFrame:
    """One pass over (lang, text) rows: phrases that occur at least ``least`` times in a language."""
    shared = docs.sparkSession.sparkContext.broadcast((known, before))

    def count_in(batches):
        for batch in slices(batches, "text"):
            langs = batch.column("lang").dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                texts = batch.column("text").filter(pc.equal(langs.indices, k)).drop_null().to_pylist()
                for block in _pieces(texts):
                    for phrases, n in count_phrases(block, lang, longest, *shared.value, bits):
                        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(n)), phrases, pa.array(n)], ["lang", "phrase", "n"])

    rows = docs.mapInArrow(count_in, "lang string, phrase binary, n long")
    return saved(rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
                 .where((F.col("n") >= least) | (F.col("phrase") == F.lit(b""))), "phrases")


def _closed(docs: DataFrame, least: int, longest: int, bits: int, proposed: DataFrame | None = None) -> DataFrame:
    """All phrases of up to ``longest`` words that occur at least ``least`` times, by passes until the border holds."""
    before, known = None, np.zeros(-(-bits // 64), np.int64) if proposed is None else _filled(proposed, bits)
    found = _counted(docs, least, longest, known, None, bits)
    latest = found
    while True:
        words = F.size(F.split(F.col("phrase").cast("string"), " "))
        wider = known | _filled(latest.where((F.col("phrase") != F.lit(b"")) & (words < longest)), bits)
        if np.array_equal(wider, known):
            return found
        before, known = known, wider
        latest = _counted(docs, least, longest, known, before, bits)
        found = found.unionByName(latest)


def frequent_phrases(docs: DataFrame, least: int = 10, longest: int = 3, sample: float = 0.125, lang: str = "lang",
                     text: str = "text") -> DataFrame:
    """Phrases of one to ``longest`` words that occur at least ``least`` times in a language: lang, phrase, n.

    A-Z are lower-cased; phrases are words in a row between the marks of :data:`STOPS`, and
    overlapping occurrences count.  Each language also has the empty phrase, whose count is the
    number of all its words.  Null languages count as ``und``, null texts hold no words.
    The sample has the share ``sample`` of the documents, and a phrase is proposed from a somewhat lower count than
    its share of ``least``.
    """
    source = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), raw(text).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_BITS, max(LEAST_BITS, size // BYTES_PER_BIT))
    proposed = _closed(source.sample(sample, seed=1), max(2, int(0.8 * sample * least)), longest, bits)
    return _closed(source, least, longest, bits, proposed.where("phrase != X''"))


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2000, inside: int = 50,
                 lang: str = "lang", text: str = "text") -> DataFrame:
    """The phrases of two to ``longest`` words whose parts keep together most, for each language.

    With a occurrences of the phrase, and l and r of the two parts that a cut gives,
    a cut scores floor(1,000,000 a a / (l r)).  The lowest-scoring cut counts (the earliest
    of equal ones).  A phrase is left out if one longer frequent phrase that contains it has at
    least ``inside`` percent of its occurrences.  Returns lang, rank, phrase, a, l, r, n (all words of the
    language) and score for the first ``top`` phrases by score, a and then the bytes of the phrase.
    """
    found = frequent_phrases(docs, least, longest, lang=lang, text=text).withColumn("phrase", F.col("phrase").cast("string"))
    words = F.split("phrase", " ")
    candidates = saved(found.where(F.size(words) > 1).select("lang", "phrase", words.alias("words"), F.col("n").alias("a")),
                       "candidates")

    def part(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("1000000BD * cast(a as decimal(15)) * cast(a as decimal(15)) div (cast(l as decimal(15)) * cast(r as decimal(15)))")
    scored = (cuts.select("lang", "phrase", "a", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
              .groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min("cut").alias("cut")))

    sizes = F.filter(F.sequence(F.lit(1), F.size("words") - 1), lambda size: size > 1)
    parts = F.flatten(F.transform(sizes, lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: part(at, size))))
    longer = (candidates.select("lang", F.explode(parts).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = found.where("phrase = ''").select("lang", "n")
    return ranked.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a",
                                                            "cut.l", "cut.r", "n", "cut.score")
