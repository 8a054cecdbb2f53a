"""Quality rules, collocations and resampling against brute force. All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from rollcall.llm import collocations, quality_rules, resampling

SPACE = " \t\n\x0b\x0c\r"
# Columns whose names the operators use themselves come with the documents.
DOCS = "doc_id long, text string, lang string, source string, n long, size string, n_words string, group string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, 1, "x", "y", "z") for i, t, lang, s in rows], DOCS)


def low(text):
    return bytes(b + 32 if 65 <= b < 91 else b for b in (text or "").encode())


@pytest.fixture(scope="module")
def corpus():
    rnd = random.Random(11)
    words = ["the", "New", "york", "city", "é", "漢字", "of", "a-b", "x"] + ["w%d" % i for i in range(30)]
    def text():
        out = []
        for _ in range(rnd.randint(1, 60)):
            out.append(rnd.choice(["new york city", "New  York", "of the"]) if rnd.random() < 0.3 else rnd.choice(words))
            out.append(rnd.choice([" ", " ", " ", "\t", ", ", ".", "\n"]))
        return "".join(out)
    rows = [(i, text(), rnd.choice(["en", "en", "de", None]), "s%d" % (i % 2)) for i in range(150)]
    return rows + [(200, None, "en", None), (201, "", None, "s1"), (202, " \n.,", "fr", "s1"), (203, "again and " * 4000, "en", "s1"),
                   (204, "one two\n" * 9, "de", "s0"), (205, rows[3][1], "en", "s0"), (206, "#a$ b* |", "de", None)]


def test_text_counts_match_brute_force(spark, corpus):
    want = {}
    for i, text, *_ in corpus:
        text = text or ""
        w = [x for x in re.split(f"[{SPACE}]+", text) if x]
        lines = [x for x in text.split("\n") if x.strip(SPACE)]
        places = collections.defaultdict(list)
        for k in range(len(w) - 7):
            places[tuple(w[k:k + 8])].append(k)
        again = {j for p in places.values() if len(p) > 1 for k in p for j in range(k, k + 8)}
        want[i] = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again),
                   len(w) < 20 or 100 * len(again) > 30 * len(w))
    judged = quality_rules.judge_quality(table(spark, corpus))
    got = {r.doc.doc_id: tuple(r)[1:7] for r in judged.collect()}
    assert got == want
    assert judged.where("base_failed AND kept").isEmpty()
    assert quality_rules.judge_quality(table(spark, [])).count() == 0


def test_outliers_of_a_group_are_rejected_however_many_share_a_fault(spark):
    rnd = random.Random(5)
    def words(n, mark=""):
        return " ".join("".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 8))) + mark for _ in range(n))
    # A fifth of the texts of one source carry a symbol on every word; in the other they are ordinary.
    rows = [(i, words(rnd.randint(40, 200), "###" if i % 5 == 0 else ""), "en", "web") for i in range(300)]
    rows += [(1000 + i, words(100, "#"), "en", "code") for i in range(100)] + [(2000, words(60, "#"), "fr", None)]
    kept = {r.doc.doc_id for r in quality_rules.judge_quality(table(spark, rows)).where("kept").collect()}
    assert kept == {i for i, *_ in rows if i >= 1000 or i % 5}


def test_chi_square_bounds():
    # Values of a printed table for four dimensions.
    assert round(quality_rules.chi_square_bound(0.05, 4), 3) == 9.488 and round(quality_rules.chi_square_bound(0.001, 4), 3) == 18.467


def test_collocations_match_brute_force(spark, corpus):
    count = {lang: collections.Counter() for lang in ("en", "de", "fr", "und")}
    total = collections.Counter()
    for _, text, lang, _ in corpus:
        lang = lang or "und"
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", low(text)):
            w = [x.decode() for x in re.findall(rb"[^\x20\x09]+", piece)]
            total[lang] += len(w)
            count[lang].update(tuple(w[k:k + n]) for n in range(1, 5) for k in range(len(w) - n + 1))
    want = []
    for lang, c in count.items():
        inside = collections.Counter()
        for p, a in c.items():
            for n in range(2, len(p)):
                for k in range(len(p) - n + 1):
                    inside[p[k:k + n]] = max(inside[p[k:k + n]], a if a >= 5 else 0)
        found = []
        for p, a in c.items():
            if len(p) > 1 and a >= 5 and 100 * inside[p] < 80 * a:
                score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        want += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:40])]
    # A filter of few bits lets rare pairs through and must not change the result.
    for bits in (26, 8):
        got = collocations.mine_collocations(table(spark, corpus), min_count=5, top=40, filter_bits=bits)
        assert sorted(map(tuple, got.collect())) == sorted(want)
    assert len(want) > 60 and collocations.mine_collocations(table(spark, [])).count() == 0


def test_crcs_of_spans_follow_from_prefixes():
    import numpy as np

    data = np.frombuffer(random.Random(1).randbytes(70_001), np.uint8)
    prefixes = resampling.prefix_crcs(data)
    starts, ends = np.array([0, 0, 5, 69_000, 3]), np.array([0, 70_001, 6, 70_001, 66_000])
    assert resampling.span_crcs(prefixes, starts, ends).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(starts, ends)]
    assert resampling.prefix_crcs(data[:0]).tolist() == [0]


@pytest.mark.parametrize("lengths", [(1, 1), (1, 3)])
def test_resampling_matches_brute_force(spark, corpus, lengths):
    def buckets(text):
        w = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(text))
        runs = [b" ".join(w[k:k + n]) for n in range(lengths[0], lengths[1] + 1) for k in range(len(w) - n + 1)]
        return len(w), [zlib.crc32(r) % 500 for r in runs]

    texts = {i: buckets(t) for i, t, *_ in corpus}
    target = [(1, "New York city of", "en", "s"), (2, None, "en", "s"), (3, "漢字", "en", "s")]
    s, t = (collections.Counter(b for x in xs for b in x[1]) for xs in (texts.values(), [buckets(x[1]) for x in target]))
    all_s, all_t = sum(s.values()) + 500, sum(t.values()) + 500
    want = {}
    for i, (_, found) in texts.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in found)
        h = int(hashlib.sha256(b"2024:%d" % i).hexdigest()[:8], 16)
        want[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i in want if texts[i][0] >= 20), key=lambda i: (-want[i][2], i))
    for place, i in enumerate(able[:25 * len(able) // 100]):
        want[i][3] = place + 1
    got = resampling.resample(table(spark, corpus), table(spark, target), percent=25, lengths=lengths, buckets=500)
    assert {r.doc_id: list(r)[1:] for r in got.collect()} == want
    lost = resampling.resample(table(spark, [(None, "a b " * 20, "en", "s")]), table(spark, [])).collect()
    assert [(r.doc_id, r.n_features, r.score, r["rank"]) for r in lost] == [(None, 40, None, None)]
    assert resampling.resample(table(spark, []), table(spark, target)).where(F.col("rank").isNotNull()).count() == 0
