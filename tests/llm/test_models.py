import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeshift.llm import class_lm, language_id
from storeshift.llm.class_lm import exchange_clusters, score_texts
from storeshift.llm.language_id import fit_documents, language_of
from storeshift.llm.license_scan import order_templates, scan_licenses, split_words, TEMPLATES
from storeshift.llm.url_filter import judge_urls

from .corpus import alnum_words, make_docs, real_docs, space_words


def unigram_recount(docs):
    counts = Counter(w for held, t in docs if not held for w in [*space_words(t), None])
    total, kinds = sum(counts.values()), len(counts)
    out = []
    for held, text in docs:
        words = [*space_words(text), None]
        out.append((held, len(words), sum(w in counts for w in words), total,
                    sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words)))
    return out


@pytest.mark.parametrize("dictionary", [30, 100_000])
def test_unigram_scores_equal_a_recount_with_and_without_rare_words(spark, dictionary):
    texts = [None, "", "a b A", "never seen", "é É x"] + [f"common words and rare{i}" for i in range(60)] + ["long " * 20_000]
    docs = make_docs(spark, texts)
    rows = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 5 == 3, dictionary=dictionary, clustered=10, classes=4).collect()}
    for i, want in enumerate(unigram_recount([(i % 5 == 3, t) for i, t in enumerate(texts)])):
        r = rows[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == want[:4]
        assert r["unigram_score"] == pytest.approx(want[4])
        assert r["score"] < 0


def test_classes_predict_held_out_texts_better_than_single_words(spark):
    docs = real_docs(spark, scale="sf0.01")
    row = score_texts(docs, F.col("doc_id") % 7 == 2).where("held_out").agg(
        F.sum("score").alias("model"), F.sum("unigram_score").alias("base")).first()
    assert row["model"] > 0.98 * row["base"]


def test_every_training_word_gets_the_class_of_its_neighbours(spark):
    # Made-up grammar: x words and y words take turns, and each rare one stands in a single text.
    texts = [f"x{i % 5} y{i % 4} rare{i}x y{i % 3} x{i % 4} rare{i}y" for i in range(400)]
    docs = make_docs(spark, texts)
    words = class_lm.dictionary_words(docs, 10)
    assert set(words[1:]) == {b"x0", b"x1", b"x2", b"x3", b"y0", b"y1", b"y2", b"y3", b"x4"}
    coded = class_lm.code_texts(docs.selectExpr("doc_id as row", "doc_id", "false as held_out", "cast(text as binary) as text"), words)
    class_of = np.array([0] + [1 if w[:1] == b"x" else 2 for w in words[1:]] + list(range(3, 3 + class_lm.ENDINGS)))
    placed = class_lm.best_classes(coded, class_of, class_lm.class_pairs(coded, class_of, "codes"), 10, 10, 2, seen=1).collect()
    assert len(placed) == 800 and all(r["n"] == 1 for r in placed)
    assert sorted(Counter(r["class"] for r in placed).values()) == [400, 400]


def test_narrow_and_wide_counters_give_the_same_classes(spark):
    docs = make_docs(spark, [f"w{i % 700} v{i % 30} w{i % 90} v{i % 7}" for i in range(3000)] + ["w1 v1 " * 40_000])
    words = class_lm.dictionary_words(docs)
    coded = class_lm.code_texts(docs.selectExpr("doc_id as row", "doc_id", "false as held_out", "cast(text as binary) as text"), words)
    class_of = np.array([0] + [1 + (w[:1] == b"w") for w in words[1:]] + list(range(3, 3 + class_lm.ENDINGS)))
    pairs = class_lm.class_pairs(coded, class_of, "codes")
    found = [sorted(class_lm.best_classes(coded, class_of, pairs, 1, len(words), 2, wide=wide).collect()) for wide in (None, 3)]
    assert found[0] == found[1] and len(found[0]) == len(words) - 1
    counts = Counter(w for r in docs.collect() for w in r["text"].split())
    assert all(r["n"] == counts[words[r["word"]].decode()] for r in found[0])


def test_scores_of_odd_tables(spark):
    assert score_texts(make_docs(spark, []), F.lit(False)).collect() == []
    row, = score_texts(make_docs(spark, ["a b"]), F.lit(True)).collect()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["unigram_score"]) == (3, 0, 0, 0)


def test_exchange_finds_alternating_classes():
    # Symbols 1 to 3 are followed by 4 to 8 and the other way round.
    pairs = np.zeros((9, 9))
    pairs[1:4, 4:9] = pairs[4:9, 1:4] = 10
    cls = exchange_clusters(pairs, 9, 2)
    assert len(set(cls[1:4])) == len(set(cls[4:9])) == 1 and cls[1] != cls[4] and cls[0] == 0


def test_languages_of_held_out_documents(spark):
    docs = real_docs(spark)
    model = fit_documents(docs.where("doc_id % 5 <> 0"))
    judged = docs.where("doc_id % 5 = 0").select("lang", language_of(F.col("text"), model).alias("p")).collect()
    assert sum(r["lang"] == r["p"]["lang"] for r in judged) >= 0.97 * len(judged)
    assert all(0 <= r["p"]["score"] <= 1 for r in judged)
    odd = make_docs(spark, [None, "", "123 !? ½", "é", "the " * 50_000]).select(language_of(F.col("text"), model).alias("p")).collect()
    assert [r["p"]["lang"] == "und" for r in odd] == [True, True, True, False, False]
    assert fit_documents(docs.limit(0)) is None
    assert docs.limit(1).select(language_of(F.col("text"), None)["lang"]).first()[0] == "und"


def best_containment(text, template):
    words, wanted = alnum_words(text), set(alnum_words(template))
    size = len(alnum_words(template))
    blocks = [words[i:i + size] for i in range(max(1, len(words) - size + 1))]
    if size <= 4:
        return float(alnum_words(template) in blocks)
    return max(len(wanted & set(b)) / len(wanted) for b in blocks)


def test_license_blocks_equal_a_search_of_all_windows(spark):
    apache, grant = TEMPLATES["apache-2.0"].splitlines()[0], TEMPLATES["mit-grant"]
    texts = [None, "", apache, f"Some words. {apache.upper()}; more words " * 3, apache.replace("Version", "Release"),
             grant.replace("charge", "fee"), grant[:60], "x " * 40_000 + grant, "the license under the apache version 2 0",
             "CC-BY, cc by cc by. All rights\nreserved. GNU general public license!"]
    rows = sorted(scan_licenses(make_docs(spark, texts)).collect(), key=lambda r: r["doc_id"])
    for text, row in zip(texts, rows):
        assert row["n_words"] == len(alnum_words(text))
        want = {label for label, lines in TEMPLATES.items() for t in lines.splitlines() if best_containment(text, t) >= 0.9}
        assert {b["label"] for b in row["blocks"]} == want
    assert [tuple(p) for p in rows[9]["phrases"]] == [("cc-by", 0), ("cc-by", 2), ("cc-by", 4), ("gpl", 10), ("reserved", 6)]
    assert len(rows[3]["blocks"]) == 3
    assert scan_licenses(make_docs(spark, [])).collect() == []


def test_usual_license_notices_get_their_label(spark):
    notices = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": "mit",
        "License: MIT": "mit",
        "Licensed under the Apache License 2.0": "apache-2.0",
        "                                 Apache License\n                           Version 2.0, January 2004": "apache-2.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or any later version.": "gpl-3.0",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License": "lgpl",
        "the GNU Lesser General Public License as published by the Free Software Foundation, either version 3": "lgpl",
        "the GNU General Public License as published by the Free Software Foundation, either version 2": None,
        "You should have received a copy of the GNU Affero General Public License along with this program.": "agpl-3.0",
        "Distributed under the ISC license.": "isc",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": "bsd",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc-4.0",
        "Mozilla Public License Version 2.0": "mpl-2.0",
        "He said the MIT under Compton grew.": None,
        "Permission is hereby granted, for free, to any person who obtains a copy of this software and its associated "
        "documentation files (the Software), to deal in the Software without restriction": None,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this program and associated "
        "documentation files (the Program), to deal in the Program without restriction": "mit-grant",
        "The driver has a license, and the school released version 2.0 of its public timetable under the general terms.": None,
    }
    rows = sorted(scan_licenses(make_docs(spark, list(notices))).collect(), key=lambda r: r["doc_id"])
    assert [{b["label"] for b in r["blocks"]} for r in rows] == [{x} - {None} for x in notices.values()]


def test_prefix_holds_the_rarest_words():
    template, = order_templates({"x": "a b c d e f g h i j"}, {w.encode(): i for i, w in enumerate("jihgfedcba")}, 0.8)
    assert template.needed == 8 and template.prefix == {b"j", b"i", b"h"}
    assert split_words("Été-X_1".encode()) == ["Été".encode(), b"x", b"1"]


def test_url_rules_and_verdicts(spark):
    urls = [None, "", "no scheme/net/", "http://Shop.Example.NET/en/1?x=1", "https://example.net", "https://a.net/fr/", "x://b.example.com/de/#y",
            "http://museum.org/fr/a", "http://notexample.com/de/", "http://mynet/", "http://a.org?b", "ftp://a.net/x\n/y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = sorted(judge_urls(pages).collect(), key=lambda r: r["page_id"])
    assert [r["rule"] for r in rows] == [None, None, None, "example.net/en/", None, "net/", "example.com/de/", "org/fr/", None, None, None, "net/"]
    assert (rows[3]["host"], rows[3]["path"]) == ("shop.example.net", "/en/1")
    assert [(r["host"], r["path"]) for r in rows[:3]] == [("", "")] * 3
    assert {r["verdict"] for r in rows} <= {"allow", "block"}
    assert judge_urls(pages.limit(0)).collect() == []


def test_trees_learn_labels_from_the_url_alone(spark):
    # Made-up rule: long numbers in the path mean a blocked page.
    urls = [(f"https://site{i % 40}.example.com/" + ("9" * 12 if i % 2 else "about") + f"/{i % 10}", i % 2) for i in range(1200)]
    labelled = spark.createDataFrame(urls[:600], "url string, label int")
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls[600:])], "page_id long, url string")
    rows = judge_urls(pages, rules=(), labelled=labelled).collect()
    assert sum((r["verdict"] == "block") == bool(urls[600 + r["page_id"]][1]) for r in rows) >= 0.97 * 600


def test_copies_of_a_url_do_not_crowd_others_out_of_the_sample(spark):
    # Made-up rule: long numbers in the path mean a blocked page.
    urls = [(f"https://site{i % 40}.example.com/" + ("9" * 12 if i % 2 else "about") + f"/{i % 10}/{i}", i % 2) for i in range(600)]
    labelled = spark.createDataFrame(urls[:300], "url string, label int").crossJoin(spark.range(300)).drop("id")
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls[300:])], "page_id long, url string")
    rows = judge_urls(pages, rules=(), labelled=labelled, sample=300).collect()
    assert sum((r["verdict"] == "block") == bool(urls[300 + r["page_id"]][1]) for r in rows) >= 0.97 * 300


def test_language_sample_is_bounded_and_repeatable(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(language_id, "fit", lambda texts, labels: fitted.append((texts, labels)))
    texts = [f"text {i}" for i in range(500)] + ["123"] * 100 + ["a" * 10_000, None]
    docs = make_docs(spark, texts)
    language_id.fit_documents(docs, sample=40)
    language_id.fit_documents(docs.repartition(7), sample=40)
    assert fitted[0] == fitted[1] and len(fitted[0][0]) == 40
    language_id.fit_documents(docs, sample=1000, sample_bytes=2_000)
    language_id.fit_documents(docs, sample=1000)
    assert sum(map(len, fitted[2][0])) <= 2_000 and sorted(fitted[3][0]) == sorted(texts[:500] + texts[600:601])
    assert language_id.fit_documents(make_docs(spark, [])) is None
    assert language_id.fit_documents(make_docs(spark, ["123", None])) is None


def test_training_counts_need_only_coded_texts(spark):
    words = [b"\n", b"a", b"b"]
    rows = spark.createDataFrame([(0, "a b A"), (1, "b"), (2, None)], "row long, text string")
    coded = class_lm.code_texts(rows.selectExpr("row", "row as doc_id", "false as held_out", "cast(text as binary) as text"), words)
    counts, pairs = class_lm.count_training(coded.select("codes"), words, 2)
    assert counts.tolist() == [3, 2, 2]
    other = 2 + class_lm.ending_class(b"b")
    assert (pairs[0, 1], pairs[1, other], pairs[other, 1], pairs[1, 0], pairs[0, other], pairs[other, 0], pairs.sum()) == (
        1, 1, 1, 1, 1, 1, 7)
