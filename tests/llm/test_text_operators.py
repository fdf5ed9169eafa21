"""Text corpus operators against plain versions, on small rows made up for the tests."""

import os
import random
import re
import tracemalloc
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from strata.llm import (bpe, contamination, language, lines, near_duplicates, passages, quality,
                        sharding, token_counts, urls)
from strata.llm.components import connected_components

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts() -> list[str | None]:
    """Random words with exact and near copies, repeated passages and odd texts."""
    rnd = random.Random(5)
    words = ["".join(rnd.choice("etaoinshr") for _ in range(rnd.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    base, passage = text(120), text(40)
    texts = [None, "", " \n\t ", "one", "one", "a b", "ab " * 400, base, base, "x" * 5000, "Ünï 日本 <|endoftext|> é"]
    for changes in range(12):
        near = base.split(" ")
        for _ in range(changes):
            near[rnd.randrange(len(near))] = rnd.choice(words)
        texts.append(" ".join(near))
    return texts + [f"{text(30)}\n{passage}\n{text(20)}" for _ in range(8)]


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, ["hot", None, "b"][min(2, i % 7)], None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_brute_force(docs, none):
    for size, percent in ((3, 90), (5, 80)):
        sets = {}
        for i, t in enumerate(TEXTS):
            w = (t or "").lower().split()
            sets[i] = {tuple(w[j:j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
        group = {i: i for i in sets}
        for _ in sets:
            for a in sets:
                for b in sets:
                    if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                        group[a] = group[b] = min(group[a], group[b])
        got = near_duplicates.link_documents(docs, size, percent).collect()
        assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
            i: (len(s), group[i]) for i, s in sets.items()}
    assert near_duplicates.link_documents(none).count() == 0


def test_texts_under_one_id_keep_their_links(spark):
    one, two = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    rows = [(5, one), (5, two), (6, one + " x"), (7, two + " x"), (8, two)]
    got = near_duplicates.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted((r["id"], r["component_id"]) for r in got) == [(5, 5), (5, 5), (6, 5), (7, 5), (8, 5)]


def test_repeated_passages_match_brute_force(docs, none):
    seen, want = set(), {}
    for i, t in enumerate(TEXTS):
        data, gone = (t or "").encode(), set()
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(data[at:at + 100])
        want[i] = bytes(b for at, b in enumerate(data) if at not in gone)
    assert {r["doc_id"]: bytes(r["kept"]) for r in passages.remove_repeated_passages(docs).collect()} == want
    assert passages.remove_repeated_passages(none).count() == 0


def test_passages_shuffle_texts_once(spark, docs, tmp_out):
    docs.write.parquet(f"{tmp_out}/docs")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")  # the first plan then shows what is reused
        cut = passages.remove_repeated_passages(spark.read.parquet(f"{tmp_out}/docs"))
        plan = cut._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(re.findall(r"[-:] Exchange hashpartitioning\(doc#\d+L, version#", plan)) == 1
    assert re.search(r"ReusedExchange \[doc#\d+L, version#\d+L, text#", plan)


def test_passages_hash_texts_in_little_memory():
    data = random.Random(9).randbytes(4000)
    rolling = passages.RollingHash(1 << 21)
    tracemalloc.start()
    try:
        runs = passages._window_runs(((i, 0, data) for i in range(1000)), 100, 32, rolling)
        assert sum(int(r[-1].sum()) for r in runs) == 1000 * 3901
        assert tracemalloc.get_traced_memory()[1] < 32 << 20
    finally:
        tracemalloc.stop()


def test_neighbouring_repeated_windows_travel_as_one_run(spark):
    rnd = random.Random(10)
    passage, *other = (rnd.randbytes(n) for n in (1000, 50, 70))
    rows = [(1, 0, other[0] + passage, [0], [951]), (2, 0, other[1] + passage, [0], [971])]
    texts = spark.createDataFrame(rows, "doc long, version long, text binary, starts array<long>, counts array<long>")
    assert [tuple(r) for r in passages._second_pass(texts, 100, 4).collect()] == [(2, 70, 901)]


def test_passages_of_rows_with_one_id(spark):
    rnd = random.Random(8)
    long, other = ("".join(rnd.choice("etaoin ") for _ in range(300)) for _ in range(2))
    rows = [(1, long), (1, long), (2, "new " + long), (3, other), (3, long + other), (3, "short"), (3, long + other)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 7):
        got = {}
        for r in passages.remove_repeated_passages(frame.repartition(parts)).collect():
            got.setdefault((r["doc_id"], r["n_bytes"]), []).append(bytes(r["kept"]).decode())
        assert got[1, 300] == [long] * 2 and got[2, 304] == ["new "] and got[3, 5] == ["short"]
        # Of the two long texts of id 3, the first by hash keeps what both hold.
        assert (got[3, 300], got[3, 600]) in (([other], [""] * 2), ([""], [other] * 2))


def test_benchmark_passages_match_brute_force(spark, docs, none):
    words = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").lower())
    items = [("1", " ".join(TEXTS[7].split()[10:40])), ("2", "ONE"), ("3", None), (None, "ab ab ab"), ("5", "")]
    windows = {}
    for name, text in items:
        w = words(text)
        size = min(13, len(w))
        for at in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[at:at + size]), set()).add(name or "")
    found = contamination.find_benchmark_passages(
        docs, spark.createDataFrame(items, "item_id string, text string"))
    for r in found.collect():
        w, hit, names = words(r["text"]), set(), set()
        for window, owners in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    names |= owners
        assert (r["word_count"], r["words_hit"], {m["item_id"] for m in r["matches"]}) == (
            len(w), len(hit), names)
    empty = none.withColumn("item_id", F.lit("1"))
    assert contamination.drop_contaminated(docs, empty).count() == len(TEXTS)
    for items in (empty, spark.createDataFrame([("1", None), ("2", "")], "item_id string, text string")):
        for r in contamination.find_benchmark_passages(docs, items).collect():
            assert (r["word_count"], r["matches"], r["contaminated"]) == (len(words(r["text"])), [], False)


def test_tokens_match_the_public_tokenizer(docs, none):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    for r in bpe.decode(bpe.encode(docs, path, lexicon_words=50), path).collect():
        assert r["tokens"] == tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["decoded"] == (r["text"] or "")
    both = {r["doc_id"]: r["decoded"] for r in bpe.encode(docs, path, decoded=True).collect()}
    assert both == {i: t or "" for i, t in enumerate(TEXTS)}
    assert bpe.encode(none, path).count() == 0


def test_token_counts_match_the_public_tokenizer(docs):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    scores, model = token_counts.unigram_scores(path), sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces:
        piece.score = scores.get(piece.piece, 0) / token_counts.SCORE_STEPS
    exact = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, path).collect()}
    assert got == {i: len(exact.encode(t or "")) for i, t in enumerate(TEXTS)}


def test_language_on_texts_not_learnt_from(spark, sf0001, none):
    path = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    table = spark.read.parquet(f"{sf0001}/documents.parquet")
    judged = language.run_language_identification(spark, sf0001).where("held_out")
    right = judged.join(table, "doc_id").where("lang is not null").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.9
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {tuple(r)[1:] for r in language.predict(odd, language.train(none, path)).collect()} == {("und", 0.0)}


def test_repeat_measures_and_verdicts(docs, none):
    for r in quality.score_quality(docs).collect():
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", TEXTS[r["doc_id"]] or "") if x]
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        covered = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
        assert (r["n_words"], r["n_repeat_words"], r["word_chars"]) == (len(w), len(covered), sum(map(len, w)))
        full = [x for x in (TEXTS[r["doc_id"]] or "").split("\n") if x.strip(quality.SEPARATORS)]
        assert (r["n_symbols"], r["n_dup_lines"]) == (
            sum(c in "#*$%&|<>" for x in w for c in x), len(full) - len(set(full)))
        assert r["base_failed"] == (len(w) < 50 or 2 * len(covered) > len(w))
        assert not (r["base_failed"] and r["kept"])
    assert quality.score_quality(none).count() == 0


def test_rule_accuracies_are_recovered(spark):
    rnd, planted = random.Random(4), {"a": 0.95, "b": 0.85, "c": 0.7, "d": 0.9}
    rows = []
    for _ in range(20000):
        truth = 1 if rnd.random() < 0.8 else -1
        rows.append([0 if rnd.random() < 0.2 else truth if rnd.random() < a else -truth for a in planted.values()])
    votes = spark.createDataFrame(rows, ", ".join(f"vote_{n} int" for n in planted))
    good, found = quality.estimate_accuracies(votes, list(planted))
    assert good == pytest.approx(0.8, abs=0.03) and found == pytest.approx(planted, abs=0.03)


def test_noisy_texts_are_rejected_and_clean_ones_kept(spark):
    rnd = random.Random(9)
    word = lambda: "".join(rnd.choice("etaoinshr") for _ in range(rnd.randint(2, 8)))
    clean = [" ".join(word() for _ in range(80)) + "." for _ in range(40)]
    # Deliberately corrupted texts, made up for this test.
    noisy = [" ".join(word() + rnd.choice(["$$$", "&&&"]) for _ in range(80)) for _ in range(4)]
    noisy += [" | ".join(word() for _ in range(80)) for _ in range(4)]
    rows = [(i, t) for i, t in enumerate(clean + noisy)]
    got = quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in got if r["kept"]} == set(range(len(clean)))
    assert not any(r["base_failed"] for r in got)


def test_shards_are_equal_and_mixed(spark, none):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"),
                                    F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, "b").alias("source"))
    placed = sharding.interleave(rows, shards=7).collect()
    for shard in range(7):
        some = [r for r in placed if r["shard"] == shard]
        assert sorted(r["slot"] for r in some) == list(range(len(some))) and len(some) in (428, 429)
        assert 140 <= sum(r["source"] == "hot" for r in some) <= 146
    assert sharding.interleave(none, shards=3).count() == 0


def test_repeated_line_windows_are_cut(spark, none):
    rows = spark.createDataFrame([(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\ny"), (3, "a\nb"), (4, None), (5, "\n\n\n"),
                                  (None, "a\nb\nc"), (6, "b\nc\nd")], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(rows.where("doc_id is not null")).collect()}
    assert got == {1: "a\nb\nc\nd", 2: "x\ny", 3: "a\nb", 4: None, 5: "\n\n\n", 6: ""}
    assert lines.drop_repeated_lines(rows).count() == 7 and lines.drop_repeated_lines(none).count() == 0


def test_line_windows_match_brute_force(spark):
    rnd = random.Random(6)
    pool = ["a", "b", "c", " a ", "", "d", "  "]
    rows = [(i // 2, "\n".join(rnd.choice(pool) for _ in range(rnd.randint(1, 12)))) for i in range(60)]
    rows += [(70, "Share"), (71, "\n\nShare\n\nbut not this"), (72, "\n\nShare\n\nnor that"), rows[5]]
    first, windows = {}, {}
    for i, text in sorted(set(rows), key=lambda r: r[0]):
        at = [(n, line.strip()) for n, line in enumerate(text.split("\n")) if line.strip()]
        windows[i, text] = [(tuple(x for _, x in at[k:k + 3]), at[k][0], at[k + 2][0]) for k in range(len(at) - 2)]
        for w, start, _ in windows[i, text]:
            first.setdefault(w, []).append((i, text, start))
    got = spark.createDataFrame(rows, "doc_id long, text string").withColumn("was", F.col("text"))
    for r in lines.drop_repeated_lines(got.repartition(4)).collect():
        own, gone = (r["doc_id"], r["was"]), set()
        for w, start, end in windows[own]:
            places = [p for p in first[w] if p[0] == first[w][0][0]]
            if len({p[1] for p in places}) > 1 and r["doc_id"] == places[0][0]:
                break  # which of two texts under one id comes first is not fixed here
            if (*own, start) != places[0]:
                gone |= set(range(start, end + 1))
        else:
            kept = [x for n, x in enumerate(r["was"].split("\n")) if n not in gone]
            assert (r["text"], r["lines_removed"]) == ("\n".join(kept), len(gone))


def test_texts_under_one_id_keep_their_lines(spark):
    rows = [(0, "a\nb\nc"), (1, "x\na\nb\nc\nalone"), (1, "one\ntwo\nthree\nfour\nfive"), (1, "one\ntwo\nthree\nfour\nfive")]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in got) == ["a\nb\nc"] + ["one\ntwo\nthree\nfour\nfive"] * 2 + ["x\nalone"]


def test_decisions_reach_aliases(spark):
    rules = spark.createDataFrame(urls.RULES, "host string, path string, decision string")
    pages = spark.createDataFrame(
        [(1, "http://a.net/es/1"), (2, "http://b.org/x"), (3, "https://b.org/y#top"), (4, "http://c.com/"),
         (5, None), (6, "no scheme"), (7, "http://WWW.Example.com/en/1?q"), (8, "http://example.com/en/2"),
         (9, "http://example.com")], "page_id long, url string")
    links = spark.createDataFrame([("http://b.org/x", "http://a.net/es/1"), ("http://b.org/y", "http://a.net/fr/1"),
                                   ("http://b.org/y", "http://c.com/"), (None, "http://c.com/")],
                                  "source string, target string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in urls.judge_urls(pages, rules, links).collect()}
    assert got == {1: ("net/es/", "block"), 2: (None, "block"), 3: (None, "allow"), 4: ("com/", "allow"),
                   5: (None, "allow"), 6: (None, "allow"), 7: ("www.example.com/en/", "allow"),
                   8: ("example.com/en/", "block"), 9: (None, "allow")}


def test_links_are_resolved_as_browsers_do(spark):
    pages = ["http://a.org/x/y/page?q=1#top", "http://a.org", "http://a.org/x/", "https://a.org?z"]
    targets = ["page2.html", "../up", "../../../top/", "./", "..", "?id=3&amp;n=4", "/root/./a/../b?c=../d", "//b.org/e",
               "https://c.org/../f", "g/h?i=/j", "."]
    rows = [(p, f'<link rel="canonical" href="{t}">') for p in pages for t in targets]
    rows += [(None, rows[0][1]), ("no scheme", rows[0][1]), (pages[0], None), (pages[0], '<link rel="canonical" href="#part">'),
             (pages[0], '<meta http-equiv="refresh" content="0; url=next?a=1&amp;b=2">')]
    got = urls.page_links(spark.createDataFrame(rows, "url string, html string")).collect()
    expected = {(p, t): urljoin(p, t.replace("&amp;", "&")) for p in pages for t in targets if not t.startswith(("//", "https:"))}
    found = {(r["source"], r["target"]) for r in got}
    assert {(p, u) for (p, _), u in expected.items()} <= found
    assert {(pages[0], "http://b.org/e"), (pages[0], "https://c.org/../f"), (pages[0], pages[0]),
            (pages[0], "http://a.org/x/y/next?a=1&b=2")} <= found
    assert len(got) == len(rows) - 1


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).selectExpr("id a", "id + 1 b").union(spark.sql("select 100L, 101L union all select 5L, null"))
    got = {r["node"]: r["component"] for r in connected_components(chain).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}
