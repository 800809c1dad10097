"""Web archives, phrase collocations and source divergence against plain definitions, on small tables made up here."""

import base64
import hashlib
import random
import re
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from pyspark.errors import PySparkException

from eventlens.llm import phrases
from eventlens.llm.divergence import shares, source_divergence
from eventlens.llm.phrases import collocations, frequent_phrases
from eventlens.llm.web_archive import header_field, page_of, read_archive, write_archive, write_warc_files

WORDS = ["the", "new", "York", "city", "of", "red", "Tape", "é", "x\x1fy", "日本", "a'b", "-"]


def made_up_texts(n: int, seed: int = 0) -> list[str]:
    """Random words with stops of all kinds between them, so that phrases repeat."""
    r = random.Random(seed)
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b", "! "]
    return ["".join(WORDS[min(int(r.expovariate(0.4)), 11)] + r.choice(ends) for _ in range(r.randrange(60))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*made_up_texts(120), None, "", " \n.. ", "once only", "new york " * 3000, "ÀB" * 500]
    r = random.Random(5)
    rows = [(i, t, r.choice(["en", "de", None]), r.choice(["a", "b", "ü", None]), 0, "x", 1) for i, t in enumerate(texts)]
    rows += rows[:7] + [(900, None, "fr", "quiet", 0, "x", 1), (901, "x", "fr", "b", 0, "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n int, phrase string, term int")


def expected_collocations(rows, least, longest, top):
    f, result = defaultdict(Counter), []
    for r in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            f[r["lang"] or "und"].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, n in f.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, k = min((1_000_000 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        total = sum(a for p, a in n.items() if len(p) == 1)
        result += [(lang, i, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("least,longest,top", [(10, 3, 2000), (3, 4, 25)])
def test_collocations(docs, least, longest, top):
    found = collocations(docs, least, longest, top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected_collocations(docs.collect(), least, longest, top)


def test_phrase_counts_do_not_depend_on_the_sample(docs, monkeypatch):
    results = []
    for share, bits in ((0.01, 1 << 20), (0.9, 1 << 20), (0.2, 64)):  # a filter of 64 bits admits nearly every phrase
        monkeypatch.setattr(phrases, "LEAST_BITS", bits)
        monkeypatch.setattr(phrases, "MOST_BITS", bits)
        results.append({(r["lang"], bytes(r["phrase"])): r["n"] for r in frequent_phrases(docs, 5, 3, sample=share).collect()})
    assert len(results[0]) > 30 and results[0] == results[1] == results[2]


def test_false_alarms_of_the_filter_hide_no_phrase():
    bits, lang, text = 1 << 12, "en", b"a b c. a b c"

    def held(*found):
        filled = np.zeros(bits // 64, np.int64)
        for phrase in found:
            place = crc32(lang.encode()) % phrases.PRIME
            for word in phrase.split():
                place = (place * phrases.FACTOR + crc32(word)) % phrases.PRIME
            filled[place % bits >> 6] |= np.int64(1) << np.int64(place % bits & 63)
        return filled

    def counts(*filters):
        return [(p, n) for found, ns in phrases.count_phrases(text, lang, 3, *filters, bits)
                for p, n in zip(found.to_pylist(), ns.tolist())]

    before = held(b"a", b"b", b"a b", b"b c")  # "b c" stands for a false alarm: "c" is missing
    first, second = counts(before, None), counts(before | held(b"c"), before)
    assert first == [(b"", 6), (b"a", 2), (b"b", 2), (b"c", 2), (b"a b", 2)]
    assert second == [(b"b c", 2), (b"a b c", 2)]


def test_long_texts_are_cut_between_pieces():
    text = b"New York, " * 1000 + b"x" * 5000
    pieces = list(phrases._pieces([text, b"last"], most_bytes=100))
    assert b"".join(pieces) == (text + b".last").translate(phrases.PLAIN) and len(pieces) > 90


def expected_divergence(rows, least_docs, top):
    n, docs, groups = defaultdict(Counter), defaultdict(Counter), {(r["lang"] or "", r["source"] or "") for r in rows}
    for r in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or ""))
        for key in ((r["lang"] or "", r["source"] or ""), r["lang"] or ""):
            n[key].update(terms)
        docs[r["lang"] or ""].update(set(terms))
    result = []
    for lang, source in groups:
        kept = [t for t, k in docs[lang].items() if k >= least_docs]

        def share(key, term):
            return 1 + 10**9 * (n[key][term] + 1) // (sum(n[key][t] for t in kept) + len(kept))

        def surplus(other, term):
            p, q = share((lang, source), term), share(other, term)
            return (p - q) ** 2 // q

        pairs = [(-sum(surplus((lang, s), t) for t in kept), s.encode()) for g, s in groups if g == lang and s != source]
        terms = [(-surplus(lang, t), t.encode()) for t in kept if n[lang, source][t] and share((lang, source), t) > share(lang, t)]
        for part, held in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            result += [(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(held, 1)]
    return sorted(result)


@pytest.mark.parametrize("top,block", [(200, 1 << 20), (3, 4)])
def test_source_divergence(docs, top, block):
    found = source_divergence(docs, top=top, block_terms=block)
    assert sorted(map(tuple, found.collect())) == expected_divergence(docs.collect(), 3, top)


def test_shares_of_huge_counts_are_exact():
    import numpy as np
    n = 10**12 + 7
    assert shares(np.array([0, n]), 3 * n).tolist() == [1, 1 + 10**9 * (n + 1) // (3 * n)]


@pytest.fixture(scope="module")
def pages(spark):
    html = ["<p>é</p>", "", None, "long " * 4000, "a\r\n\r\nb", "<p>é</p>", "", "long " * 4000, "<p>é</p>", "end\r\n\r\n"]
    rows = [(i if i != 4 else -4, f"http://example.org/{i}" if i % 3 else None, t, "x", 1) for i, t in enumerate(html)]
    return spark.createDataFrame([*rows, (5_000_000_000, "http://a\nb", "a\r\n\r\nb", "x", 1)],
                                 "page_id long, url string, html string, header string, size int")


@pytest.mark.parametrize("least", [0, 100])
def test_archive_round_trip(spark, pages, scratch_dir, least):
    write_archive(pages, f"{scratch_dir}/archive", least)
    rows = pages.collect()
    last, payloads = {}, {r["page_id"]: (r["html"] or "").encode() for r in rows}
    for i, payload in payloads.items():
        last[payload] = max(i, last.get(payload, i))
    found = read_archive(spark, f"{scratch_dir}/archive")
    held = {r["page_id"]: r for r in found.select("*", header_field("header", "WARC-Type").alias("kind"),
                                                  page_of(header_field("header", "WARC-Refers-To")).alias("refers")).collect()}
    assert len(held) == len(rows) and spark.read.parquet(f"{scratch_dir}/archive/payloads").count() == len(last)
    for i, payload in payloads.items():
        again = last[payload] != i and len(payload) >= least
        assert (held[i]["kind"], held[i]["refers"]) == (("revisit", last[payload]) if again else ("response", None))
        assert bytes(held[i]["payload"]) == payload and held[i]["size"] == len(payload)
        assert held[i]["sha1"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()

    write_warc_files(found, f"{scratch_dir}/warc")
    stream, read = b"".join(p.read_bytes() for p in Path(f"{scratch_dir}/warc").glob("part-*")), {}
    while stream:  # a plain reader of the format: header, as many bytes as it says, two line ends
        header, _, stream = stream.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        block, end, stream = stream[:size], stream[size:size + 4], stream[size + 4:]
        assert header.startswith(b"WARC/1.1\r\n") and end == b"\r\n\r\n"
        read[fields["WARC-Record-ID"]] = (fields["WARC-Type"], block.partition(b"\r\n\r\n")[2])
    assert len(read) == len(rows)
    assert Counter(b for kind, b in read.values() if kind == "response") == Counter(
        payloads[i] for i in payloads if held[i]["kind"] == "response")


def test_damaged_archives_are_noticed(spark, pages, scratch_dir):
    write_archive(pages, f"{scratch_dir}/archive")
    stored = spark.read.parquet(f"{scratch_dir}/archive/payloads")
    stored.where("octet_length(payload) > 0").write.parquet(f"{scratch_dir}/short/payloads")
    stored.selectExpr("address", "concat(payload, X'00') AS payload").write.parquet(f"{scratch_dir}/changed/payloads")
    for name in ("short", "changed"):
        spark.read.parquet(f"{scratch_dir}/archive/records").write.parquet(f"{scratch_dir}/{name}/records")
        with pytest.raises(PySparkException, match="payload"):
            read_archive(spark, f"{scratch_dir}/{name}").collect()


def test_empty_tables(spark, docs, pages, scratch_dir):
    write_archive(pages.limit(0), f"{scratch_dir}/none")
    for result in (read_archive(spark, f"{scratch_dir}/none"), collocations(docs.limit(0)), source_divergence(docs.limit(0))):
        assert result.collect() == []
