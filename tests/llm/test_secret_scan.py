import re

from storeshift.llm.secret_scan import STRONG, scan_secrets

from .corpus import make_docs, real_docs

ASSIGN = re.compile(r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|"""
                    r"""[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def strong_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(STRONG[k].kind, s, e) for s, k, e in sorted(found)]


def spans(rows, weak):
    return [(r["doc_id"], [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["weak"] == weak]) for r in rows]


# All credentials here are made up for the test.
KEY_ID = "AKIA" + "MADEUPFORTEST123"
BARE = "madeUpForThisTest0" * 2 + "ABCD"
TEXTS = [
    None, "", "no secrets", f"id {KEY_ID}", f"é𝒳 password = 'made-up-value-123' {KEY_ID}{KEY_ID} tail",
    "token: secret:madeupvalue12345", "token=secret=madeupvalue12345", "AKIASHORT AKIA" + "A" * 14, "f" * 15 + " " + "f" * 16,
    "Api_Key:" + "k" * 12 + "\napikey:" + "k" * 11, ("password=madeupvalue" + "x" * 30 + " ") * 2000,
    f"token = {'0123456789abcdef' * 2}", "paſſword=madeupvalue123", "passwd:\tmadeupvalue123",
]


def test_strong_spans_equal_a_regex_recount(spark):
    rows = scan_secrets(make_docs(spark, TEXTS).selectExpr("*", "1 as row", "2 as matches")).collect()
    assert sorted(spans(rows, False)) == [(i, strong_spans(t)) for i, t in enumerate(TEXTS)]


def test_documents_table(spark):
    docs = real_docs(spark, scale="sf0.1")
    expected = [(r["doc_id"], strong_spans(r["text"])) for r in docs.collect()]
    assert sorted(spans(scan_secrets(docs).collect(), False)) == sorted(expected)
    assert sum(len(s) for _, s in expected) > 100


def test_weak_parts_are_reported_only_together(spark):
    far = " word" * 200
    texts = [
        f"{BARE}",                                                  # a bare string alone
        f"{KEY_ID} {BARE}",                                         # completed by the access id
        f"{KEY_ID}{far} {BARE}",                                    # the id is out of scope
        "see https://store.example.com/page",                       # an address alone
        f"{KEY_ID} {BARE} https://store.example.com/page",          # all three parts
        f"user = shopper https://store.example.com/ {far}",         # no secret
        "user = shopper password = made-up-value-123",              # login completed by the password
    ]
    found = dict(spans(scan_secrets(make_docs(spark, texts)).collect(), True))
    kinds = {i: [k for k, _, _ in s] for i, s in found.items()}
    assert kinds == {0: [], 1: ["key"], 2: [], 3: [], 4: ["key", "endpoint"], 5: [], 6: ["login"]}
    (_, start, end), = found[1]
    assert texts[1][start:end] == BARE


def test_a_text_full_of_parts(spark):
    text = f"{KEY_ID} {BARE} https://a.example.com/x " * 3000
    row, = scan_secrets(make_docs(spark, [text])).collect()
    assert len(row["spans"]) == 9000


def test_empty_table(spark):
    assert scan_secrets(make_docs(spark, [])).collect() == []
