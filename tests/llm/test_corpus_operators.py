"""Each corpus operator on small rows made up here, odd ones included, against plain statements of its rule."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random

import numpy as np
import pytest

from sandlake.llm import (
    decontaminate, disclosure, jaccard, language, pieces, quality, shards, toxicity, urls, warc,
)

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so", "pa", "ne") for b in ("r", "n", "sta", "vi", "do", "l", "ma", "zu")]


def text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated and long texts; columns named like results."""
    texts = [None, "", " \n\t", "one", text(1, 80), text(1, 80), text(2, 20_000), "## \U0001F600 ²." * 40]
    return spark.createDataFrame([(i, t, 0.5, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, score double, n_words string").repartition(3)


def empty(df):
    return df.where("false")


def test_languages(spark, odd):
    docs = spark.createDataFrame(
        [("a" if i % 2 else "b", " ".join(w[::-1] if i % 2 else w for w in text(i, 60).split())) for i in range(60)],
        "lang string, text string")
    model = language.train(docs)
    found = language.identify_languages(docs, model).collect()
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in found)
    rows = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(odd, model, keep=["doc_id"]).collect()}
    assert [rows[i] for i in range(3)] == ["und"] * 3 and rows[4] in ("a", "b")
    assert language.identify_languages(empty(odd), language.train(empty(docs))).count() == 0


def test_quality_statistics_and_monotone_trees(odd):
    counts, _ = quality.statistics("a b c a b c\nx #\nx #\n\n")
    assert counts == (10, 10, 2, 1, 6, True)
    rng = np.random.default_rng(0)
    x = rng.random((3000, 2))
    y = (x[:, 0] + 0.3 * rng.random(3000) < 0.6).astype(float)
    trees = quality.fit_trees(x, y, [-1, 0])
    assert ((trees.score(x) > 0.5) == (y == 1)).mean() > 0.9
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.5)])
    assert (np.diff(trees.score(line)) <= 1e-12).all()
    rows = {r["doc_id"]: r for r in quality.judge_quality(odd, trees_for_all(), keep=["doc_id"]).collect()}
    assert rows[0]["n_words"] == 0 and rows[0]["base_failed"] and not rows[0]["kept"] and rows[6]["n_words"] == 20_000


def trees_for_all() -> quality.BoostedTrees:
    return quality.fit_trees(np.zeros((0, 10)), np.zeros(0), list(quality.FEATURES.values()))


def test_toxic_sentences_are_found_from_document_labels(odd):
    clean = [text(i, 40).replace(" ", ". ", 3) for i in range(300)]
    labels = [int(i % 4 == 0) for i in range(300)]
    texts = [t + ". kar grobian lon." if y else t for t, y in zip(clean, labels)]  # an insult made up for the test
    model = toxicity.fit(texts, labels)
    assert all((model.judge(t)[0] >= 0.3) == bool(y) for t, y in zip(texts, labels))
    start, end = model.judge("Kar lon. A grobian ne. Mir.")[1][0]
    assert "grobian" in "Kar lon. A grobian ne. Mir."[start:end]
    rows = {r["doc_id"]: r for r in toxicity.score_toxicity(odd, model, keep=["doc_id"]).collect()}
    assert rows[0]["score"] == rows[1]["score"] == 0.0


def test_pieces_equal_the_library(odd):
    own = pieces.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(3)
    parts = ["the", "ing", "a", " ", "  ", "   ", "\n", "\r", "\t", "é", "漢", "①", "\U0001F600", "23", ".", "();", "▁", "==", "²."]
    for _ in range(3000):
        t = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        assert own.encode(t) == own.model.encode(t)
    found = pieces.encode_pieces(odd, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    for r in found:
        assert r["ids"] == own.model.encode(r["text"] or "")
        assert r["decoded_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest()


def test_identifiers_and_disclosing_words(spark, odd):
    t = "é a@b.co_x@y.org 1.2.3.4.5.6.7.8 300.1.1.1, 4539 1488 0343 6467, 1234567890123 +34 (600) 111-222 +1 2"
    docs = spark.createDataFrame([(1, t)] + [(i, f"{text(i, 30)} Zorbafel me@site.org {text(-i, 30)}") for i in range(2, 8)]
                                 + [(i, text(i, 60)) for i in range(8, 40)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in disclosure.find_personal_data(docs).collect()}
    assert [(s["kind"], s["value"]) for s in rows[1]["base"]] == [
        ("email", "a@b.co"), ("email", "_x@y.org"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4539 1488 0343 6467"),
        ("phone", "+34 (600) 111-222")]
    assert all(t[s["start"]:s["end"]] == s["value"] for s in rows[1]["base"])
    assert [s["value"] for s in rows[3]["terms"]] == ["Zorbafel"] and not rows[9]["base"]
    clean = {r["doc_id"]: r["text"] for r in disclosure.remove_personal_data(docs).collect()}
    assert "[NAME] [EMAIL]" in clean[3] and clean[9] == text(9, 60)
    assert disclosure.find_personal_data(odd).count() == 8 and disclosure.remove_personal_data(empty(odd)).count() == 0


def test_a_word_discloses_an_identifier_of_a_single_text(spark):
    own = f"{text(1, 5)} Zorbafel me@site.org {text(2, 5)}"  # a name and an address made up for the test
    docs = spark.createDataFrame([(0, own)] + [(i, text(i, 60)) for i in range(1, 100)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in disclosure.find_personal_data(docs).collect()}
    assert [s["value"] for s in rows[0]["terms"]] == ["Zorbafel"] and not any(rows[i]["terms"] for i in range(1, 100))


def test_disclosing_words_are_found_in_the_whole_text(spark):
    own = f"Zorbafel {text(1, 700)} me@site.org {text(2, 700)} zorbafel"  # a name and an address made up for the test
    docs = spark.createDataFrame([(0, own)] + [(i, text(i, 60)) for i in range(1, 100)], "doc_id long, text string")
    terms = disclosure.find_personal_data(docs).where("doc_id = 0").first()["terms"]
    assert [(s["start"], s["value"]) for s in terms] == [(0, "Zorbafel"), (len(own) - 8, "zorbafel")]


def test_a_disclosing_word_is_found_in_texts_without_identifiers(spark):
    """The names and the address are made up for the test; one name has a letter whose lower-case form is longer."""
    own = [f"{text(i, 9)} Zorbafel İbrafel me@site.org" for i in range(8)]
    docs = spark.createDataFrame(list(enumerate(own + ["kar Zorbafel lon İbrafel", "kar Zorbafel lon İbrafel"] + [text(i, 60) for i in range(10, 200)])),
                                 "doc_id long, text string")
    rows = {r["doc_id"]: r for r in disclosure.find_personal_data(docs).collect()}
    assert all([(s["start"], s["value"]) for s in rows[i]["terms"]] == [(4, "Zorbafel"), (17, "İbrafel")] for i in (8, 9))
    assert len(rows) == 200 and not any(rows[i]["base"] or rows[i]["terms"] for i in range(10, 200))
    clean = {r["doc_id"]: r["text"] for r in disclosure.remove_personal_data(docs).collect()}
    assert clean[8] == clean[9] == "kar [NAME] lon [NAME]" and clean[10] == text(10, 60)


def test_copies_do_not_hide_a_disclosing_word(spark):
    own = [f"{text(i, 9)} Zorbafel me@site.org" for i in range(3)]  # a name and an address made up for the test
    docs = spark.createDataFrame(list(enumerate(own + own[:1] * 300 + [text(i, 60) for i in range(3, 100)])), "doc_id long, text string")
    rows = disclosure.find_personal_data(docs).where("size(base) > 0").collect()
    assert len(rows) == 303 and all([s["value"] for s in r["terms"]] == ["Zorbafel"] for r in rows)


def test_names_beside_identifiers_are_told_from_other_rare_words(spark):
    """Every text has forty words of its own; names and addresses are made up for the test."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghijklmnoprstuvz", k=9))
    people = [(word().capitalize(), word().capitalize(), f"u{i}@site.org") for i in range(40)]
    rows, names = [], {}
    for i in range(400):
        own = [w for pair in zip(text(i, 160).split(), (word() for _ in range(40))) for w in pair] + text(-i, 120).split()
        if i % 4 == 0:
            first, last, address = people[i // 4 % 40]
            at = rng.randrange(len(own))
            own[at:at] = [first, last, address]
            names[i] = {first, last}
        rows.append((i, " ".join(own)))
    found = disclosure.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    marked = {r["doc_id"]: {s["value"] for s in r["terms"]} for r in found}
    caught = sum(len(names[i] & marked[i]) for i in names)
    wrong = sum(len(marked[i] - names.get(i, set())) for i in marked)
    assert caught >= 0.9 * 2 * len(names) and wrong <= 0.02 * 200 * len(names)


def test_rows_without_an_id_of_their_own_are_cleaned(spark):
    rows = [(None, "aa bb@site.org", 1), (None, None, 2), (7, "xx cc@site.org yy", 3), (7, "dd@site.org", 4), (7, "plain", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, body string, base int")  # addresses made up for the test
    clean = {r["base"]: r["body"] for r in disclosure.remove_personal_data(docs, text="body").collect()}
    assert clean == {1: "aa [EMAIL]", 2: None, 3: "xx [EMAIL] yy", 4: "[EMAIL]", 5: "plain"}


def test_url_rules(spark):
    pages = spark.createDataFrame(list(enumerate([
        "http://WWW.Example.com/en/1", "http://a.example.com/en/1?x", "https://other.com/", "http://x.net/fr/2", "http://x.net/de/",
        "http://casino-win.org/a", "http://x.com", "no url", None])), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge_urls(pages, urls.rule_table(spark)).collect()}
    assert got == {
        0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 1: ("a.example.com", "/en/1", "example.com/en/", "block"),
        2: ("other.com", "/", "com/", "allow"), 3: ("x.net", "/fr/2", "net/fr/", "block"), 4: ("x.net", "/de/", None, "allow"),
        5: ("casino-win.org", "/a", None, "block"), 6: ("x.com", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow")}


def test_benchmark_text_against_every_window(spark, odd):
    items = [(1, text(101, 40)), (2, "Kar lon"), (3, None), (4, text(102, 12)), (10, text(101, 15))]
    texts = [text(i, 30) + " " + " ".join(text(101, 40).split()[i:i + 8 + i]) + "! " + text(-i, 9) for i in range(12)]
    texts += ["KAR, lon.", text(102, 12) * 2, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (5_000_000, 10):
        got = {r["doc_id"]: r for r in decontaminate.find_benchmark_text(docs, bench, words_per_block=block).collect()}
        for i, t in enumerate(texts):
            words, hit, found = decontaminate.words_of(t), set(), set()
            for item, content in items:
                own = decontaminate.words_of(content)
                n = min(10, len(own))
                windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if n else set()
                for k in range(len(words) - n + 1):
                    if tuple(words[k:k + n]) in windows:
                        hit |= set(range(k, k + n))
                        found.add(str(item))
            assert (got[i]["n_words"], got[i]["n_hit"], got[i]["n_items"]) == (len(words), len(hit), len(found))
            assert got[i]["items_sha256"] == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    assert decontaminate.find_benchmark_text(odd, empty(bench)).where("contaminated").count() == 0


def test_shards_are_balanced_and_gapless(spark, odd):
    docs = spark.createDataFrame([(i, text(i, i % 50)) for i in range(900)], "doc_id long, text string").repartition(7)
    rows = shards.assign_shards(docs, 8).collect()
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(8)]
    assert len(rows) == 900 and max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    for s in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == s)
        assert slots == list(range(len(slots)))
    assert shards.assign_shards(odd).count() == 8 and shards.assign_shards(empty(odd)).count() == 0


def test_archive_round_trip(spark, tmp_path):
    tricky = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\n"
    pages = spark.createDataFrame([(1, "http://a/", tricky), (2, "http://b/", "x"), (3, None, tricky), (4, "http://d/", None)],
                                  "page_id long, url string, html string").repartition(2)
    warc.write_archive(pages, f"{tmp_path}/archive")
    captures = warc.assemble_captures(warc.read_archive(spark, f"{tmp_path}/archive")).collect()
    got = {int(c["metadata"]["fields"]["page-id"]): c for c in captures}
    assert bytes(got[3]["response"]["payload"]).decode() == tricky and got[4]["response"]["payload_bytes"] == 0
    assert got[1]["response"]["type"] == "revisit" and got[1]["response"]["refers_to"] == got[3]["response"]["record_id"]
    digest = base64.b32encode(hashlib.sha1(tricky.encode()).digest()).decode()
    assert got[1]["response"]["payload_digest"] == got[3]["response"]["payload_digest"] == digest
    assert got[1]["response"]["payload_bytes"] == len(tricky.encode()) and all(c["request"] for c in captures)


def test_archives_are_well_formed(spark, tmp_path):
    """Every record ends in two line breaks at the place its length names, and a payload on most pages is in several files."""
    pages = spark.createDataFrame([(i, f"http://a/{i}", "same\n\n" if i % 3 else f"own {i}\n") for i in range(90)],
                                  "page_id long, url string, html string").repartition(6)
    warc.write_archive(pages, f"{tmp_path}/archive")
    revisits = []
    for file in tmp_path.glob("archive/*.gz"):
        content, types = gzip.decompress(file.read_bytes()), []
        while content:
            head, _, rest = content.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            size = int(fields["Content-Length"])
            assert head.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
            content = rest[size + 4:]
            types.append(fields["WARC-Type"])
        revisits.append(types.count("revisit"))
    assert sum(revisits) == 59 and max(revisits) < 30


def test_near_copies_against_all_pairs(spark, odd):
    rng, texts = random.Random(8), []
    for i in range(60):
        words = text(i, rng.randint(3, 90)).split()
        for _ in range(rng.randint(1, 4)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = rng.choice(WORDS)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    sets = [set(jaccard.gram_set(t).tolist()) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if least[a] != least[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    low, high = sorted((least[a], least[b]))
                    least = [low if x == high else x for x in least]
        break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_classes(docs).collect()}
    assert got == {i: (len(sets[i]), least[i]) for i in range(len(texts))}
    rows = {r["doc_id"]: r["component_id"] for r in jaccard.similar_classes(odd).collect()}
    assert rows == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7}
