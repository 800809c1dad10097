"""Byte-level byte-pair encoding and decoding with Spark's higher-order functions.

A token is written as one character: the code point is its rank plus OFFSET, so
characters sort like ranks and a word is a short string of them.  A fold
merges, again and again, the neighbours whose union has the lowest rank, which it
looks up in a literal map.  Corpora repeat their words: the distinct words are
counted over all texts, the frequent ones are folded once and looked up, and
the rest are folded where they stand.
"""

from __future__ import annotations

import base64
from collections.abc import Callable

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.texts import free_name
from eventlens.session import saved

#: How texts are cut into words before merging.  White space means all of Unicode's.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
         r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+")
WORD_END = "a1"  # in no word, since none has a digit behind a letter
OFFSET = 256  # ranks up to 55,039 stay below the surrogates
MARK = "\ue000"  # starts an entry of the rank map, and stands for a word still to be folded
SLOTS = 1 << 17
MOST_FREQUENT = 400_000  # words whose ids are kept at hand; the others are folded at each place


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary in a file of lines ``base64 rank``."""
    lines = spark.read.text(path).collect()
    ranks = {base64.b64decode(token): int(rank) for token, rank in (r[0].split() for r in lines if r[0].strip())}
    if max(ranks.values()) + OFFSET >= 0xD800:
        raise ValueError(f"{path} has ranks beyond {0xD800 - OFFSET - 1}")
    return ranks


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _rank_map(ranks: dict[bytes, int]) -> Column:
    """A literal map from two neighbouring tokens to the one they form.

    It is an array of slots, found by a hash of the pair; each holds its entries as one string.
    """
    slots = [""] * SLOTS
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            pair = ranks.get(token[:cut]), ranks.get(token[cut:])
            if None not in pair:
                text = "".join(chr(r + OFFSET) for r in pair)
                slots[xxhash.xxh64_intdigest(text.encode(), 42) % SLOTS] += MARK + text + chr(rank + OFFSET)
    return F.split(F.lit("\n".join(slot or MARK for slot in slots)), "\n")


def _union(table: Column, tokens: Column, at: Column) -> Column:
    """The token that those at ``at`` and behind it form by the map ``table``, or MARK."""
    pair = F.substring(tokens, at, F.lit(2))
    # SLOTS is a power of two, so the sign of the hash does not matter.
    slot = F.get(table, F.xxhash64(pair).bitwiseAND(F.lit(SLOTS - 1)).cast("int"))
    # What follows the pair's entry; a slot without that entry stays whole and starts with MARK.
    return F.left(F.call_function("substring_index", slot, F.concat(F.lit(MARK), pair), F.lit(-1)), F.lit(1))


def word_folder(ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """An expression that turns a word into its tokens, one character each.

    Beside the tokens, the fold keeps what each two neighbours would form, and the lowest of these.  A merge changes only
    the two pairs around it, so only those are looked up again.  A word stands between two
    spaces meanwhile, which form nothing with any token.
    """
    rank_map = _rank_map(ranks)
    single = "".join(chr(ranks[bytes([b])] + OFFSET) for b in range(256))
    latin = "".join(map(chr, range(256)))

    def state(tokens: Column, unions: Column) -> Column:
        return _let(unions, lambda u: F.struct(tokens.alias("tokens"), u.alias("unions"), F.array_min(F.split(u, "")).alias("lowest")))

    def merge(table: Column, s: Column) -> Column:
        return _let(F.position(s["lowest"], s["unions"]), lambda at: _let(
            F.overlay(s["tokens"], s["lowest"], at, F.lit(2)), lambda tokens: state(tokens, F.overlay(
                s["unions"], F.concat(_union(table, tokens, at - 1), _union(table, tokens, at)), at - 1, F.lit(3)))))

    def folded(table: Column, word: Column) -> Column:
        start = F.concat(F.lit(" "), F.translate(F.decode(F.encode(word, "UTF-8"), "ISO-8859-1"), latin, single), F.lit(" "))
        first = _let(start, lambda tokens: state(tokens, F.array_join(F.transform(
            F.sequence(F.lit(1), F.length(tokens) - 1), lambda at: _union(table, tokens, at)), "")))
        turns = F.sequence(F.lit(1), F.greatest(F.octet_length(word) - 1, F.lit(1)))
        return F.aggregate(turns, first, lambda s, _: F.when(s["lowest"] == MARK, s).otherwise(merge(table, s)),
                           lambda s: F.trim(s["tokens"]))

    # The map is named once, since every mention would be sent to the tasks as a copy of its own.
    return lambda word: _let(rank_map, lambda table: folded(table, word))


def _frequent_words(words: DataFrame, most: int) -> DataFrame:
    """Words of a (word, n) table that occur at least twice and as often as keeps their number within ``most``."""
    kept, least = 0, 1
    for n, held in sorted(((r["n"], r["count"]) for r in words.where("n > 1").groupBy("n").count().collect()), reverse=True):
        kept += held
        if kept > most:
            break
        least = n
    return words.where(F.col("n") >= max(least, 2)) if least > 1 else words.limit(0)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", most_frequent: int = MOST_FREQUENT) -> DataFrame:
    """Add ``ids``, the token ids of whole texts, as an array of integers.

    Each word that :data:`WORDS` cuts out is encoded on its own; there are no
    special tokens.  Null and empty texts have no ids.  An input column named
    ``ids`` is replaced.  ``most_frequent`` only bounds what is kept at hand, not the result.
    """
    spark, fold = docs.sparkSession, word_folder(ranks)
    whole = F.coalesce(F.col(text), F.lit(""))
    cut = F.regexp_extract_all(whole, F.lit(WORDS), F.lit(0))
    words = saved(docs.select(F.explode(cut).alias("word")).groupBy("word").agg(F.count("*").alias("n")), "words")
    folded = _frequent_words(words, most_frequent).select("word", fold(F.col("word")).alias("tokens")).toArrow()
    known = spark.sparkContext.broadcast(dict(zip(*(folded.column(c).to_pylist() for c in ("word", "tokens")))))

    @F.pandas_udf("tokens string, rest array<string>")
    def look_up(texts: pd.Series) -> pd.DataFrame:
        find, gap = known.value.get, MARK
        rows = []
        for marked in texts:
            held = marked.split(WORD_END)[:-1]
            tokens = [find(word, gap) for word in held]
            rows.append(("".join(tokens), [word for word, found in zip(held, tokens) if found is gap]))
        return pd.DataFrame(rows, columns=["tokens", "rest"])

    found = free_name(docs, "found")
    gaps = F.concat(F.transform(f"{found}.rest", fold), F.array(F.lit("")))
    tokens = F.array_join(F.zip_with(F.split(f"{found}.tokens", MARK), gaps, lambda a, b: F.concat(a, b)), "")
    one_by_one = _let(tokens, lambda t: F.slice(F.split(t, ""), F.lit(1), F.length(t)))
    # One string travels to Python much faster than an array of its words.
    marked = F.regexp_replace(whole, F.lit(WORDS), F.lit(f"$0{WORD_END}"))
    return docs.withColumn(found, look_up(marked)).withColumn("ids", F.transform(one_by_one, lambda t: F.ascii(t) - OFFSET)).drop(found)


def decode_ids(ids: str | Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of token ids stands for; unknown ids give null."""
    pieces = ["?"] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.hex()
    table = F.split(F.lit(" ".join(pieces)), " ")
    found = F.transform(ids, lambda i: F.get(table, i))
    return F.unhex(F.array_join(found, "", "?"))  # no hexadecimal digit, so the whole becomes null
