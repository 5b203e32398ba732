"""Corpus operators on small made-up rows, against plain-Python versions of their rules."""

import os
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tunestar.llm import decontaminate, language, mixing, near_duplicates, pii, quality, repeats, tokens, url_rules, warc
from tunestar.llm.words import shingle_sets

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, copy int, kept int, node int"


def words(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


# Invented texts: an original with an exact and a near copy, a long one, repeats, and odd rows.
ORIGINAL = words(0, 120)
TEXTS = [
    (1, ORIGINAL), (2, ORIGINAL), (3, words(1, 120)), (4, words(5000, 3000)), (5, words(100, 90) + "\n" + words(300, 80)),
    (6, (words(700, 9) + "\n") * 6 + words(800, 30)), (7, ""), (8, None), (9, " \t\n "), (10, "two words"), (None, words(900, 40)),
    (10, "two words"), (11, words(300, 80) + " " + words(6000, 200)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en" if i != 9 else None, f"s{(i or 0) % 2}" if i != 6 else None, len(t or ""), 5, 5, 5)
                                  for i, t in TEXTS], SCHEMA)


def components(rows, width, percent):
    """Smallest id reachable over links, by comparing all pairs."""
    sets = shingle_sets([t for _, t in rows], width)
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(set(sets[a]) & set(sets[b]))
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    ids = {x: min((rows[i][0] for i in range(len(rows)) if label[i] == x and rows[i][0] is not None), default=None) for x in label}
    return Counter((rows[i][0], len(sets[i]), ids[label[i]]) for i in range(len(rows)))


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, docs):
    found = near_duplicates.near_duplicate_components(docs, 4, 85)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == components(TEXTS, 4, 85)


def test_loose_group_of_copies_equals_a_comparison_of_all_pairs(spark):
    base = words(0, 60).split()
    rows = [(i, " ".join(f"x{i}" if j in (i % 57, i * 7 % 59) else w for j, w in enumerate(base))) for i in range(90)]
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id bigint, text string"), 4, 80)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == components(rows, 4, 80)


def test_quality_measurements(spark, docs):
    for r in quality.measured(docs).collect():
        text = r.text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
        covered = {j for i in range(len(found) - 7) if windows[tuple(found[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(covered))
    kept = quality.kept_documents(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 5, 11, None}


def test_soft_rules_are_as_strict_as_the_host_deserves(spark):
    # Invented texts: clean ones, one just past the limit for symbols, and junk.
    clean, edge, junk = words(0, 50), words(0, 50) + " #" * 6, words(0, 50) + " #" * 25
    rows = [(f"{host}-{name}", text, host) for host, bad in (("good", 4), ("bad", 36)) for name, text in [
        *((f"clean{i}", clean) for i in range(40 - bad)), *((f"junk{i}", junk) for i in range(bad)), ("edge", edge)]]
    kept = quality.kept_documents(spark.createDataFrame(rows, "doc_id string, text string, source string"))
    assert {r.doc_id for r in kept.collect()} == {i for i, text, _ in rows if text == clean} | {"good-edge"}


def test_mixing_reaches_target_weights(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a few words").alias("text"),
                                    F.when(F.col("id") < 3000, "big").otherwise("small").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("other", None)], "source string, weight double")
    sizes = {r.source: r["count"] for r in mixing.mix_sources(rows, weights).groupBy("source").count().collect()}
    assert abs(sizes["big"] - 2000) < 200 and abs(sizes["small"] - 2000) < 250


def test_mixing_draws_documents_without_an_id_one_by_one(spark):
    rows = spark.range(4000).select(F.lit(None).cast("bigint").alias("doc_id"), F.concat(F.lit("text "), F.col("id") + 1000).alias("text"),
                                    F.lit("web").alias("source"))
    copies = Counter(r.text for r in mixing.mix_sources(rows).collect())
    assert abs(sum(copies.values()) - 4000) < 300 and len(set(copies.values())) > 3


def test_language_spans_of_mixed_text(spark):
    german, english = "der und nicht ist ein auch sich mit dem", "the and that with have this from they would"
    train = spark.createDataFrame([(i, t * 3, lang) for i in range(20) for t, lang in ((german, "de"), (english, "en"))],
                                  "doc_id bigint, text string, lang string")
    model = language.fit(train)
    mixed = f"{english} {english} {german} {german}"
    asked = spark.createDataFrame([(1, german), (2, mixed), (3, None), (4, "12 34")], "doc_id bigint, text string")
    found = {r.doc_id: r for r in language.identify(asked, model).collect()}
    assert found[1].lang_pred == "de" and found[1].score == 1.0
    assert [s.lang for s in found[2].spans] == ["en", "de"]
    assert found[3].lang_pred == found[4].lang_pred == "und"


def plain_viterbi(scores, penalty):
    """The best path by its definition, word by word."""
    best, paths = list(scores[0]), [[k] for k in range(len(scores[0]))]
    for row in scores[1:]:
        top = max(range(len(best)), key=lambda k: (best[k], -k))
        came = [k if best[k] >= best[top] - penalty else top for k in range(len(row))]
        paths = [paths[c] + [k] for k, c in enumerate(came)]
        best = [max(best[k], best[top] - penalty) + row[k] for k in range(len(row))]
    return paths[max(range(len(best)), key=lambda k: (best[k], -k))]


def test_language_of_a_text_depends_on_it_alone(spark):
    german, english = "der und nicht ist ein auch sich mit dem", "the and that with have this from they would"
    train = spark.createDataFrame([(i, t * 3, lang) for i in range(20) for t, lang in ((german, "de"), (english, "en"))],
                                  "doc_id bigint, text string, lang string")
    model = language.fit(train)
    texts = [english.upper(), "İ " + german, f"{english} {german} {english}", "ΣΑΣ ΟΔΟΣ", "x", None, german.upper() + " ẞ İİ"]
    together, per_text, _, _ = model.word_scores(texts)
    labels = model.label_words(together, per_text)
    at = 0
    for text, n in zip(texts, per_text):
        alone, own, _, _ = model.word_scores([text])
        assert (alone == together[at:at + n]).all() and list(model.label_words(alone, own)) == list(labels[at:at + n])
        if n:
            assert list(labels[at:at + n]) == plain_viterbi(alone.astype(float), language.SWITCH_PENALTY)
        at += n
    asked = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string").coalesce(1)
    assert {r.doc_id: r.lang_pred for r in language.identify(asked, model).collect()}[0] == "en"


def test_many_languages(spark):
    rows = [(f"l{k:03d}", " ".join("".join(chr(97 + (k * 31 + j * (i % 5 + 1) * 7 + k // 26 * j) % 26) for j in range(6)) for i in range(40)))
            for k in range(140)]
    frame = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(rows)], "doc_id bigint, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify(frame, language.fit(frame)).collect()}
    assert sum(found[i] == lang for i, (lang, _) in enumerate(rows)) >= 135 and sum(found[i] == rows[i][0] for i in range(128, 140)) >= 11


def test_personal_data_patterns():
    # Invented numbers and addresses.
    text = "a.b@mail.example.com 10.0.0.255 10.0.0.256 4539 1488 0343 6467 4539148803436468 +1 (578) 555-6437 x@y"
    assert [(pii.KINDS[k], text[s:e]) for k, s, e in pii.pattern_spans(text)] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("phone", "+1 (578) 555-6437")]
    assert pii.pattern_spans("card 4539 1488 0343 6467.") == [(2, 5, 24)]
    assert pii.pattern_spans("a" * 200_000) == pii.pattern_spans("1" * 200_000) == []


@pytest.mark.parametrize("sample_rows", [20_000, 20])
def test_tagger_learns_every_kind_among_many_numbers(spark, monkeypatch, sample_rows):
    # Invented numbers and addresses, one of each kind.
    data = ["a.b@mail.example.com", "10.0.0.255", "4539 1488 0343 6467", "+1 (578) 555-6437"]
    rows = [(i, " ".join(f"item {i * 100 + j} sold" for j in range(30))) for i in range(300)] + [
        (1000 + i, f"write to {d} today") for i, d in enumerate(data)]
    seen = Counter()
    monkeypatch.setattr(pii, "SAMPLE_ROWS", sample_rows)
    monkeypatch.setattr(pii, "train", lambda windows, tags, seed: seen.update(tags[tags % 2 == 1].tolist()))
    pii.fit_tagger(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert all(seen[1 + 2 * kind] >= 300 for kind in range(len(pii.KINDS)))


def test_repeated_passages_and_their_removal(spark, docs):
    found = {r.doc_id for r in repeats.repeated_passages(docs).collect()}
    assert found == {1, 2, 3, 4, 5, 11}
    cleaned = repeats.without_repeats(docs)
    assert cleaned.count() == len(TEXTS) and cleaned.columns == docs.columns


def test_each_repeated_passage_stays_in_one_document(spark):
    # Documents with A, A and B, and B; ids and texts vary, so all orders of their keys occur.
    rows, blocks = [], []
    for i in range(24):
        a, b = ([f"{'wж'[i % 2]}{i}x{j}" for j in range(start, start + 100)] for start in (0, 100))
        rows += [(3 * i, " ".join(a)), (3 * i + 1, " ".join(a + b)), (3 * i + 2, " ".join(b))]
        blocks += [a, b]
    cleaned = repeats.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    left = Counter(w for r in cleaned for w in set(r.text.split()))
    assert all(left[w] for block in blocks for w in block)
    assert {left[w] for block in blocks for w in block[30:-30]} == {1}   # chunks at the ends may differ between documents


def test_archive_round_trip(spark, scratch):
    rows = [(3, "http://a/", "same"), (1, "http://b/\r\nX: y", "same"), (2, None, None), (None, "http://c/", "é"), (1, "http://b/", "same")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.write_archive(pages, f"{scratch}/archive")
    assert Counter((r.page_id, r.url, r.html) for r in warc.read_pages(spark, f"{scratch}/archive").collect()) == Counter(
        (i, u, h or "") for i, u, h in rows)
    same = [r for r in warc.read_records(spark, f"{scratch}/archive").collect() if r.payload_bytes == 4]
    assert Counter((r.record_type, r.refers_to) for r in same) == {("response", None): 1, ("revisit", 1): 2}


def test_token_counts_of_spliced_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counter = tokens.TokenCounter(path)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for text in ("", " ", "a" * 3000, "words  with   blanks \n" * 300, words(0, 20_000), "日本語 " * 9000, "x" * 25_000 + " y"):
        assert counter.count(text) == len(model.encode(text))


def test_url_rules_follow_canonical_links(spark):
    rules = spark.createDataFrame(url_rules.DEFAULT_RULES, "rule string, allow boolean")
    link = '<link rel="canonical" href="{}">'.format
    pages = spark.createDataFrame([
        (1, "http://A.example.org/es/1", ""), (2, "http://x.net/a", link("http://example.org/es/9")),
        (3, "http://y.net/a", link("http://x.net/a")), (4, "https://y.net/a#top", link("http://shop.com/fr/1")),
        (5, "http://z.net/b", link("/c")), (6, None, None), (7, "no address", "")], "page_id bigint, url string, html string")
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == {1: ("a.example.org", "example.org/es/", "block"), 2: ("x.net", None, "allow"), 3: ("y.net", None, "allow"),
                     4: ("y.net", None, "allow"), 5: ("z.net", None, "allow"), 6: ("", None, "allow"), 7: ("", None, "allow")}
    found = {r.page_id: r.verdict for r in url_rules.judge_urls(pages.where("page_id <> 4"), rules).collect()}
    assert found[2] == found[3] == "block"


def test_edited_benchmark_passages_are_found(spark, docs):
    item = " ".join(f"item{i * 37} tells" for i in range(20))
    edited = item.upper().replace("ITEM37 ", "ITEM38, ")
    asked = spark.createDataFrame([(1, words(0, 300) + " " + edited + " é"), (2, words(0, 400)), (3, None), (4, item[:60])],
                                  "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(asked, benchmark).collect()} == {(1, 7)}
    assert decontaminate.find_leaks(asked, benchmark.where("false")).count() == 0


def test_short_benchmark_items_must_occur_unchanged(spark):
    items = [(1, "Which planet has 62 moons now?"), (2, "seventeen blue ox"), (3, "how are you")]
    texts = [f"{words(i, 30)} {t} {words(i, 30)}" for i, t in enumerate(
        ["which planet has 62 moons, now", "which planet has 63 moons now", "Seventeen  BLUE ox", "seventeen blue fox", "how are you"])]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = decontaminate.find_leaks(asked, spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 1), (2, 2)}


def test_benchmark_excerpts_are_found_at_every_offset(spark):
    item = " ".join(f"{i * i * 7919 % 99991}q" for i in range(90))
    excerpts = [item[at:at + 160] for at in range(len(item) - 159)]
    edited = ["".join("#z"[i % 2] if i % 20 == 9 else c for i, c in enumerate(e)) for e in excerpts]
    asked = spark.createDataFrame([(i, f"{words(i, 30)} {e} {words(i, 30)}") for i, e in enumerate(excerpts + edited)],
                                  "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    found = {r.doc_id for r in decontaminate.find_leaks(asked, benchmark).collect()}
    assert found == set(range(2 * len(excerpts)))


def test_stages_leave_extra_columns_alone(spark, scratch):
    names = ["rate", "cdf", "kept", "n_words", "host_rate", "_host", "node", "component", "key"]
    rows = [(i, words(i * 500, 60), "web", *[i * 10 + k for k in range(len(names))]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, " + ", ".join(f"{n} bigint" for n in names))
    spark.createDataFrame([(1, words(90_000, 60))], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        found = {tuple(r)[:len(rows[0])] for r in stage(spark, docs, scratch).collect()}
        assert found <= set(rows) and (len(found) == 40 or name == "source mixing"), name


def test_stages_take_odd_and_empty_tables(spark, docs, scratch):
    spark.createDataFrame([(1, words(7000, 60))], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for rows in (docs, docs.where("false")):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, rows, scratch)
            assert set(docs.columns) <= set(result.columns), name
            result.collect()


def test_shingles_of_a_text_in_parts():
    texts = [words(0, 400) + "\n" + words(3, 50) + " end", "a b", " x ", "", None, "one\ttwo\n" * 90]
    whole = shingle_sets(texts, 4)
    for limit in (1, 5, 60, 700):
        assert all((a == b).all() and len(a) == len(b) for a, b in zip(whole, shingle_sets(texts, 4, limit)))
