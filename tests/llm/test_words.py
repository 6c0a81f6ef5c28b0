"""Phrases, resampling and licence scans against plain versions on invented rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from buslag.llm import licenses, phrases, resampling

ODD = [None, "", " ", ".", "a", "A,b;c", "é  É \x00 x\x1cy\x0b z", "new york " * 40, "new-york\tnew york.", "İß ² new york"]


def make_rows(n: int = 300) -> list[tuple]:
    pick = random.Random(1)
    words = "the of new york san diego is great big apple tree on top and café".split()
    texts = [" ".join(pick.choice(words) + pick.choice(["", "", "", "", ",", "\n"]) for _ in range(pick.randint(1, 60))) for _ in range(n)]
    texts = [t.replace("new", "New york city").replace("san", "san diego") for t in texts] + ODD + ODD
    return [(k if k % 50 else None, t, pick.choice(["en", "en", "de", None]), -1) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return make_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    # A column named like one of the results must not get in the way.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n int").withColumn("score", F.lit("x")).repartition(4)


def plain_collocations(rows, least, top):
    counts, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + m])) for m in range(1, 5) for i in range(len(words) - m + 1))
    found = {}
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    for (lang, p), a in frequent.items():
        score, k = min((2_000_000 * a // (counts[lang, p[:k]] + counts[lang, p[k:]]), k) for k in range(1, len(p)))
        longer = [b for (other, q), b in frequent.items() if other == lang and len(q) > len(p)
                  and any(q[i:i + len(p)] == p for i in range(len(q)))]
        if not any(100 * b >= 80 * a for b in longer):
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return {(lang, rank, p.decode(), -a, left, right, total[lang], -s) for lang, all_ in found.items()
            for rank, (s, a, p, left, right) in enumerate(sorted(all_)[:top], 1)}


@pytest.mark.parametrize("held", [3_000_000, 500])
def test_collocations_equal_a_plain_count(docs, rows, held, monkeypatch):
    monkeypatch.setattr(phrases, "HELD_PHRASES", held)
    got = {tuple(r) for r in phrases.collocations(docs, least=30, top=25).collect()}
    want = plain_collocations(rows, 30, 25)
    assert got == want and len({r[0] for r in want}) == 3


def test_summaries_lose_no_frequent_key():
    pick = random.Random(2)
    keys = [pick.randint(0, 5000) for _ in range(20_000)] + [k for k in range(9000, 9040) for _ in range(30)]
    pick.shuffle(keys)
    summary, part = phrases.Summary(len(keys) // 30 + 1), phrases.np.array
    for start in range(0, len(keys), 50):
        found = Counter(keys[start:start + 50])
        summary.add(part(list(found), "<u4"), part(list(found.values())))
    left, counts = summary.merge()
    assert 0 < summary.taken < 30 and len(left) <= summary.size
    assert {k for k, n in Counter(keys).items() if n >= 30} <= set(left[counts + summary.taken >= 30].tolist())


def test_tables_without_rows_give_none(docs):
    none = docs.limit(0)
    assert phrases.collocations(none).count() == resampling.draw_like(none, docs).count() == licenses.find_licenses(none, {}).count() == 0


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("widest", [1, 3])
def test_resampling_equals_a_plain_version(docs, rows, widest):
    target = docs.filter("doc_id < 40")

    def buckets(text):
        words = words_of(text)
        return [zlib.crc32(" ".join(words[i:i + m]).encode()) % 500 for m in range(1, widest + 1) for i in range(len(words) - m + 1)]

    corpus, wanted = (Counter(b for r in some for b in buckets(r[1])) for some in (rows, [r for r in rows if r[0] is not None and r[0] < 40]))
    s_all, t_all = corpus.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 500) / ((corpus[b] + 1) * (t_all + 500)))) for b in range(500)}
    want = []
    for doc_id, text, *_ in rows:
        found = buckets(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append((doc_id, len(found), weight, score, len(words_of(text))))
    able = sorted((-s, -1 if d is None else d) for d, _, _, s, n in want if n >= 20)
    drawn = able[:10 * len(able) // 100]
    got = resampling.draw_like(docs, target, widest=widest, buckets=500).collect()
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(((r.doc_id, r.n_features, r.weight, r.score, r.n_words) for r in got), key=key) == sorted(want, key=key)
    ranked = sorted((r["rank"], -r.score, -1 if r.doc_id is None else r.doc_id) for r in got if r["rank"])
    assert [r[0] for r in ranked] == list(range(1, len(drawn) + 1)) and [r[1:] for r in ranked] == drawn


@pytest.mark.parametrize("expression, names, freedom", [
    ("MIT", {"mit"}, 0.9), ("MIT OR GPL-2.0-only", {"mit", "gpl"}, 0.9), ("MIT and GPL-2.0+", {"mit", "gpl"}, 0.4),
    ("GPL-3.0-only WITH Classpath-exception-2.0 AND MIT", {"gpl", "mit"}, 0.7),
    ("MIT AND (CC0-1.0 OR AGPL-3.0-only) */ int x", {"mit", "cc0", "agpl"}, 0.9), ("CC-BY-NC-4.0 OR MIT AND LGPL-2.1", {"cc-by-nc", "mit", "lgpl"}, 0.6),
    ("(MIT OR", {"mit"}, 0.9), ("MIT OR (GPL-2.0 AND", {"mit", "gpl"}, 0.9), ("LicenseRef-Own", {"licenseref-own"}, 0.1), ("MIT)", {"mit"}, 0.9)])
def test_licence_expressions(expression, names, freedom):
    assert licenses.evaluate(expression) == (names, freedom)


def test_empty_licence_expressions():
    assert [licenses.evaluate(x) for x in ("", "(", "OR MIT", "-->")] == [None] * 4


def test_licence_places_equal_a_plain_search(spark):
    known = {"under the mit license": "mit", "cc by nc": "cc-by-nc", "the mit license": "mit"}
    pick = random.Random(7)
    parts = ["Under the MIT-License", "CC BY-NC 4.0", "the", "mit license", "under", "CC", "by", "é", "\n", "nc", "x" * 50]
    rows = [(k, " ".join(pick.choices(parts, k=pick.randint(0, 40)))) for k in range(200)]
    rows += [(900, None), (901, ""), (901, ""), (902, "cc by nc " * 5000), (903, "# SPDX-License-Identifier: Apache-2.0 OR MIT\n"), (904, "all rights reserved")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string").withColumn("labels", F.lit(1)), known).collect()
    got = {r.doc_id: r for r in got}
    for doc_id, text in rows:
        words = words_of(text)
        places = [(i, label) for p, label in known.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        r, at = got[doc_id], [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(at), min(at, default=None), max(at, default=None)), text
        assert r.base_labels == ",".join(sorted({x for _, x in places})) and {x for _, x in places} <= set(r.labels.split(",")) | {""}
        assert 0 <= r.score <= 1
    assert (got[903].labels, got[903].base_labels, got[903].score) == ("apache-2,mit", "", 0.9)
    assert (got[904].labels, got[904].score, got[901].labels, got[901].score) == ("all-rights-reserved", 0.0, "", 0.0)
