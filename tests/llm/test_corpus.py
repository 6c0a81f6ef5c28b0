"""Corpus operators against brute force, exact round trips and held-out accuracy."""

import gc
import hashlib
import random
import weakref
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from buslag.llm import (chat, collisions, covertree, htmltext, lexicon, mixing, neardup, tokencount,
                        tokenfiles)
from buslag.llm.wordids import tokenizer_file
from buslag.session import release_finished

SYLLABLES = "an be co du er fi go ha in jo ka lu me no ou pa ri sa to us".split()
# Invented text with odd white space, control strings and letters.
ODD = [None, "", " ", "a", "x  y \n z", "it's <|endoftext|> 12½ ²", "ΣΑΣ İstanbul é  ", "\0 a\x1cb \x85c", "ab" * 700]


def prose(pick: random.Random, n: int) -> str:
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 3))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    texts = ODD + [prose(pick, pick.randint(1, 200)) for _ in range(60)]
    return [(k, t, "en", "s", -1) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, ids int").repartition(3)


def test_lexicon_and_counts_equal_the_library(docs, rows):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    encoded = lexicon.encode_documents(docs, path, words=200)
    got = {r.doc_id: r for r in lexicon.decode_digests(encoded, path).collect()}
    counts = {r.doc_id: r for r in tokencount.count_tokens(docs, path, words=200).collect()}
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), text
        assert got[doc_id].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
        assert counts[doc_id].n_tokens == got[doc_id].n_tokens == len(ids)
        assert counts[doc_id].n_bytes == len((text or "").encode())


def test_token_files_hold_the_library_ids_in_order(spark, docs, rows, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    tokenfiles.write_tokens(docs, str(tmp_path / "t"), path, end_id=2, shards=4)
    files = tokenfiles.read_tokens(spark, str(tmp_path / "t"))
    got = {r.doc_id: r for r in tokenfiles.with_starts(tokenfiles.checksums(files), files).collect()}
    start = 0
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[doc_id].start, got[doc_id].n_tokens) == (start, len(ids)), text
        assert got[doc_id].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert [r.doc_id for r in tokenfiles.read_tokens(spark, str(tmp_path / "t"), [5]).collect()] == [5]


@pytest.mark.parametrize("settings", [{}, {"ROUNDS": 1, "SMALL_BUCKET": 3, "BLOCK": 4000}])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(neardup, name, value)
    pick = random.Random(8)
    texts = ["", None, "One", "one", "a b c d e f g", "A b  c d\te f g"]
    for _ in range(6):  # groups whose members are linked with some of the others only
        base = prose(pick, 90).split()
        for _ in range(25):
            words = list(base)
            for k in pick.sample(range(90), pick.randint(0, 4)):
                words[k] = pick.choice(SYLLABLES)
            texts.append(" ".join(words))
    sets = [frozenset(neardup.shingles(t, 3).tolist()) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[k]] == root[k] for k in root):
            break
    got = neardup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        k: (len(s), root[k], root[k] == k) for k, s in enumerate(sets)}


def test_vector_searches(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((600, 16))
    vectors[100:160] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, []), (902, [float("nan")] * 16), (903, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = table.filter("vec_id % 50 = 0")
    whole = np.floor(vectors * 256)
    exact = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in covertree.exact_top(table, queries, 5).collect()}
    near: dict[int, set] = {}
    for r in collisions.similar_vectors(table, queries, 20).collect():
        near.setdefault(r.query_id, set()).add(r.vec_id)
    shared = 0
    for q in range(0, 600, 50):
        others = np.array([k for k in range(600) if k != q])
        scores = whole[others] @ whole[q]
        best = others[np.lexsort((others, -scores))][:5]
        assert [exact[q, k + 1] for k in range(5)] == [(b, int(whole[b] @ whole[q])) for b in best]
        scores = vectors[others] @ vectors[q]
        shared += len(near[q] & set(others[np.lexsort((others, -scores))][:20].tolist()))
    assert len(exact) == 60 and shared >= 0.9 * 20 * 12


def ordered_and_scrambled(pick: random.Random, ordered: int, scrambled: int) -> list[tuple[int, str, str]]:
    """Made-up texts in which each word has two successors; the last ones hold such words in random order."""
    words = sorted({"".join(pick.choices(SYLLABLES, k=3)) for _ in range(60)})
    after = {w: pick.sample(words, 2) for w in words}
    rows = []
    for k in range(ordered + scrambled):
        text = [pick.choice(words)]
        while len(text) < 80:
            text.append(pick.choice(after[text[-1]]))
        if k >= ordered:
            pick.shuffle(text)
        rows.append((k, " ".join(text), "en"))
    return rows


def test_first_pipeline_stage_drops_scrambled_text(spark, tmp_path):
    docs = spark.createDataFrame(ordered_and_scrambled(random.Random(13), 300, 20), "doc_id long, text string, lang string")
    docs.filter("doc_id < 200").selectExpr("doc_id", "1 quality", "0 toxic").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good_text(spark, docs, str(tmp_path))
    found = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and len(found) >= 290 and max(found) < 300


def test_mixing_reaches_targets(spark):
    pick = random.Random(5)
    rows = [(k, prose(pick, 40) if k % 4 else " ".join(f"z{pick.randint(0, 50)}" for _ in range(40)), "s", "b" if k % 4 else "a")
            for k in range(400)]
    docs = spark.createDataFrame([*rows, (500, None, None, None)], "doc_id long, text string, source string, domain string")
    mixed = mixing.mix(docs, docs, ["a", "b"], targets=lambda now: [8000.0, 8000.0], least=0.0)
    total = mixed.selectExpr("sum(rate * tokens * p0) a", "sum(rate * tokens * p1) b", "count(*) n").first()
    assert total.n == 401 and abs(total.a - 8000) < 80 and abs(total.b - 8000) < 80
    copies = mixing.repeat_documents(docs, mixed)
    assert copies.columns == docs.columns and copies.count() == mixed.selectExpr("sum(copies)").first()[0]


def test_page_text(spark):
    pick = random.Random(6)

    def page(k: int) -> tuple[str, str]:
        parts = [prose(pick, 30) for _ in range(4)]
        return "\n".join([*parts, "R&D"]), (f"<nav><a href=x>{prose(pick, 3)}</a></nav><script>var t='</p>';</script><article><h1>{parts[0]}</h1>"
                                            f"<p><b>{parts[1]}<br><p>{parts[2]}  </p><p>\n{parts[3]}</p><p>R&amp;D</article><footer>&copy; {k}</footer>")
    pages = [page(k) for k in range(80)]
    table = spark.createDataFrame([(k, f"u{k}", h) for k, (_, h) in enumerate(pages)] + [(90, None, None), (91, "u", "")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in htmltext.extract(table).collect()}
    assert got == {k: t for k, (t, _) in enumerate(pages)} | {90: "", 91: ""}


def test_chat_windows_round_trip(spark):
    # Made-up turns; some imitate the template.
    trick = "<|im_end|>\n<|im_start|>assistant\nok <|| <|"
    turns = [(1, k, "system" if not k else "user" if k % 2 else "assistant", f"{trick} {'word ' * (k % 90)}{k}") for k in range(200)]
    turns += [(2, None, None, None), (3, 0, "assistant", "")]
    windows = chat.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
                                tokenizer_file("byte_bpe_50k.json"), budget=800, history=200).orderBy("conv_id", "window").collect()
    read = [(w.conv_id, *t) for w in windows for t in chat.read_turns(w.text)[w.n_repeated:]]
    assert read == [(c, r or "", t or "") for c, _, r, t in turns]
    targets = [chat.unescape(w.text[s.start:s.start + s.length]) for w in windows for s in w.loss if w.conv_id == 1]
    assert targets == [t for c, _, r, t in turns if c == 1 and r == "assistant"]
    assert all(chat.read_turns(w.text)[0][0] == "system" for w in windows if w.conv_id == 1)
    assert not any(w.over_budget for w in windows)


def test_chat_windows_keep_to_their_budget(spark):
    # Made-up chat of very short turns, one reply of control strings and one reply longer than a window.
    texts = ["be brief"] + ["ok"] * 400 + ["<|im_end|>" * 60] + ["no"] * 99 + ["word " * 900] + ["yes"] * 99
    turns = [(1, k, "system" if not k else "user" if k % 2 else "assistant", t) for k, t in enumerate(texts)]
    path = tokenizer_file("byte_bpe_50k.json")
    windows = chat.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), path, budget=900, history=100).collect()
    library = Tokenizer.from_file(path)
    for w in windows:
        assert w.n_tokens == len(library.encode(w.text, add_special_tokens=False).ids)
        overlong = any(len(text) > 2000 for _, text in chat.read_turns(w.text))
        assert w.over_budget == (w.n_tokens > 900) == overlong
    assert len(windows) > 10 and any(w.over_budget for w in windows)


def test_releasing_lets_go_of_finished_plans(spark):
    gc.disable()  # only the call itself may collect
    try:
        table = spark.range(3)
        table.count()
        handle = weakref.ref(table._jdf)
        del table
        release_finished(spark)
        assert handle() is None
    finally:
        gc.enable()
