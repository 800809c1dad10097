"""How far the sources of a language differ in the words they use.

Every source gets a share for each term of its language, smoothed so that
absent terms have one too, and two sources are compared over all terms both
ways.  Profiles are sparse: sorted arrays of (term id, count).  Each unordered
pair of sources is one task that brings its two profiles together; terms that
both have are found by searching the longer array, and the rest is priced from
counts of zero.  Long profiles are cut into blocks of terms, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.texts import raw, slices
from eventlens.session import saved

#: Terms are runs of Latin letters and of everything outside ASCII; A-Z become lower case.
TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
SCALE = 1_000_000_000
MOST_HELD = 400_000  # entries that a task counts before it hands them on
BLOCK_TERMS = 1 << 20


def _count_terms(batches):
    """Occurrences of each term, and documents with it, per language and source."""
    names = ["lang", "source", "term", "n", "docs"]

    def rows():
        for (lang, source), n in counts.items():
            docs = holders[lang, source]
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(n)), pa.repeat(source, len(n)), pa.array(n.keys(), pa.binary()),
                                              pa.array(n.values(), pa.int64()), pa.array(map(docs.__getitem__, n), pa.int64())], names)

    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for batch in batches:
        for part in slices([batch], "text"):
            for lang, source, text in zip(*(part.column(c).to_pylist() for c in ("lang", "source", "text"))):
                terms = text.translate(TERMS).split()
                if terms:
                    counts[lang, source].update(terms)
                    holders[lang, source].update(set(terms))
            if sum(map(len, counts.values())) > MOST_HELD:
                yield from rows()
                counts.clear()
                holders.clear()
    yield from rows()


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """Smoothed shares of ``SCALE``: 1 + floor(SCALE (count + 1) / total), exact for any count."""
    more = counts + 1
    if len(more) and int(more.max()) >= (1 << 63) // SCALE:
        more = more.astype(object)
    return (1 + SCALE * more // total).astype(np.int64)


def surplus(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How much a share of p where q is expected weighs: floor((p - q)^2 / q)."""
    return (p - q) * (p - q) // q


def merge_profiles(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray],
                   totals: tuple[int, int]) -> tuple[int, int, int]:
    """Compare two profiles, each a sorted array of term ids with their counts.

    Returns the number of terms that either has, and the summed surplus of the first over the second and of
    the second over the first, for those terms.
    """
    short, long = (0, 1) if len(one[0]) <= len(two[0]) else (1, 0)
    (ids, n), (other_ids, other_n) = (one, two)[short], (one, two)[long]
    at = np.searchsorted(other_ids, ids)
    both = np.zeros(len(ids), bool)
    inside = at < len(other_ids)
    both[inside] = other_ids[at[inside]] == ids[inside]
    alone = np.ones(len(other_ids), bool)
    alone[at[both]] = False
    none = np.zeros(1, np.int64)
    p, q, p0, q0 = (shares(x, totals[side]) for x, side in ((n, short), (other_n, long), (none, short), (none, long)))
    pairs = [(p[both], q[at[both]]), (p[~both], q0), (p0, q[alone])]
    sums = [sum(int(surplus(a, b).sum()) for a, b in pairs), sum(int(surplus(b, a).sum()) for a, b in pairs)]
    return len(ids) + int(alone.sum()), sums[short], sums[long]


def _compare(key: tuple, one: pa.Table, two: pa.Table) -> pa.Table:
    """The pair task: one block of two profiles, either of which may be absent."""
    lang, a, b, totals = key[0].as_py(), key[1].as_py(), key[2].as_py(), (key[3].as_py(), key[4].as_py())

    def profile(side: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        if not side.num_rows:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(side.column(c).chunk(0).values.to_numpy() for c in ("ids", "counts"))

    held, forth, back = merge_profiles(profile(one), profile(two), totals)
    return pa.table({"lang": [lang], "one": [a], "two": [b], "held": [held], "forth": [forth], "back": [back]})


def _share(n: str, total: str) -> Column:
    return F.expr(f"1 + {SCALE}BD * (cast({n} as decimal(20)) + 1) div {total}")


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200, lang: str = "lang", source: str = "source",
                      text: str = "text", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """Compare the sources of each language with one another, and with the language by their terms.

    A language keeps the terms that at least ``least_docs`` of its documents
    hold.  With N occurrences of V kept terms, a term with n of them has the
    share p = 1 + floor(10^9 (n + 1) / (N + V)), and a share p weighs
    floor((p - q)^2 / q) against an expected share q.  Returns lang, source, part, item, value and rank:

    * part ``pair``: each other source of the language, with the sum over all kept terms of its share as q;
    * part ``term``: the ``top`` terms that the source uses more than the language does, whose share is q.

    Ranks go by value, then by the bytes of the item.  Null languages, sources and texts count as empty;
    a source without kept terms is compared all the same, and values are 0 where the language keeps none.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts = saved(rows.withColumn("text", raw("text")).mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long")
                   .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    terms = saved(counts.groupBy("lang", "term").agg(F.sum("n").alias("whole"), F.sum("docs").alias("docs"))
                  .where(F.col("docs") >= least_docs).select("lang", "term", "whole", F.monotonically_increasing_id().alias("id")), "terms")
    kept = saved(counts.drop("docs").join(terms, ["lang", "term"]), "kept-terms")
    langs = terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("whole").alias("n_lang"))
    sums = kept.groupBy("lang", "source").agg(F.sum("n").alias("n_source"))
    groups = saved(rows.select("lang", "source").distinct().join(langs, "lang", "left").join(sums, ["lang", "source"], "left")
                   .select("lang", "source", F.coalesce("v", F.lit(0)).alias("v"), (F.col("n_lang") + F.col("v")).alias("whole_total"),
                           (F.coalesce("n_source", F.lit(0)) + F.coalesce("v", F.lit(0))).alias("total")), "sources")

    one, two = (groups.select("lang", "v", F.col("source").alias(x), F.col("total").alias(f"{x}_total")) for x in ("one", "two"))
    pairs = saved(one.join(two.drop("v"), "lang").where("one < two"), "source-pairs")
    blocks = max(1, -(-terms.count() // block_terms))
    profiles = saved(kept.groupBy("lang", "source", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
                     .agg(F.sort_array(F.collect_list(F.struct("id", "n"))).alias("terms"))
                     .select("lang", "source", "block", F.col("terms.id").alias("ids"), F.col("terms.n").alias("counts")), "profiles")
    key = ["lang", "one", "two", "one_total", "two_total", "block"]
    # Each side gets columns of its own, which a co-group of two branches of one table needs.
    sides = [profiles.withColumnRenamed("source", side).join(pairs, ["lang", side])
             .select(*(F.col(c).alias(c) for c in (*key, "ids", "counts"))).groupBy(*key) for side in ("one", "two")]
    merged = sides[0].cogroup(sides[1]).applyInArrow(_compare, "lang string, one string, two string, held long, forth long, back long")
    merged = merged.groupBy("lang", "one", "two").agg(*(F.sum(c).alias(c) for c in ("held", "forth", "back")))
    compared = (pairs.join(merged, ["lang", "one", "two"], "left").fillna(0, ["held", "forth", "back"])
                .withColumns({"p": F.expr(f"1 + {SCALE} div greatest(one_total, 1)"),
                               "q": F.expr(f"1 + {SCALE} div greatest(two_total, 1)")}))

    def way(item: str, source: str, total: str, p: str, q: str) -> Column:
        value = F.expr(f"if(v = 0, 0, {total} + (v - held) * (({p} - {q}) * ({p} - {q}) div {q}))")
        return F.struct(F.col(source).alias("source"), F.col(item).alias("item"), value.alias("value"))

    values = F.array(way("two", "one", "forth", "p", "q"), way("one", "two", "back", "q", "p"))
    by_pair = compared.select("lang", F.inline(values)).withColumn("part", F.lit("pair"))

    shared = kept.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").cast("string").alias("item"),
                                                          _share("n", "total").alias("p"), _share("whole", "whole_total").alias("q"))
    by_term = shared.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"), F.lit("term").alias("part"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = [x.withColumn("rank", F.row_number().over(order)) for x in (by_pair, by_term)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top)).select("lang", "source", "part", "item", "value", "rank")
