import pytest

from storeshift.llm import decontaminate

from .corpus import alnum_words, make_docs, real_docs


def recount(docs, items, window=13):
    windows = {}
    for item_id, text in items:
        words = alnum_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[i:i + window]), set()).add(item_id)
    lengths = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        words, hit, found = alnum_words(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if ids := windows.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


def judged(docs, items):
    return sorted((tuple(r) for r in decontaminate.contamination(docs, items).collect()), key=str)


def items_table(spark, items):
    return spark.createDataFrame(items, "item_id string, text string")


PASSAGE = "The quick brown fox jumps over a lazy dog while 13 hens watch it from the red barn"
ITEMS = [("1", PASSAGE), ("2", PASSAGE), ("10", "short item"), ("3", None), ("4", "..."), ("5", "the the the"),
         ("6", "Été ÉTÉ été " * 8), ("7", "word"), ("7", "another item with the same id")]
TEXTS = [None, "", "!!", PASSAGE, f"before {PASSAGE.upper()}, after", PASSAGE.replace("dog", "cat"), "short, item. Short item",
         "the the the the the", "Été ÉTÉ été " * 9, "word " * 3000, PASSAGE + " " + PASSAGE, "short", PASSAGE[:60],
         "another item with the same id"]


@pytest.mark.parametrize("per_pass", [200_000, 4])
def test_contamination_equals_a_recount(spark, monkeypatch, per_pass):
    monkeypatch.setattr(decontaminate, "WINDOWS_PER_PASS", per_pass)
    docs = make_docs(spark, TEXTS + ["short item"], list(range(len(TEXTS))) + [0])
    got = judged(docs.selectExpr("*", "1 as window", "2 as word", "3 as i"), items_table(spark, ITEMS))
    assert got == recount(list(enumerate(TEXTS)) + [(0, "short item")], ITEMS)


def test_documents_table(spark):
    docs, items = real_docs(spark), real_docs(spark, "benchmark")
    got = judged(docs, items)
    assert got == recount([(r["doc_id"], r["text"]) for r in docs.collect()],
                          [(str(r["item_id"]), r["text"]) for r in items.collect()])
    assert sum(1 for r in got if r[2]) > 3


def test_empty_tables(spark):
    assert judged(make_docs(spark, []), items_table(spark, ITEMS)) == []
    assert judged(make_docs(spark, ["a b"]), items_table(spark, [])) == [(0, 2, 0, [])]
