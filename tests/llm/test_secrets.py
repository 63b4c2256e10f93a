import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from vigil.llm import secrets

RULES = secrets.BASE_RULES + secrets.PROVIDER_RULES
# All keys and passwords here are made up for these tests.
KEY = "AKIA" + "ABCDEFGHIJKLMNOP"
TEXTS = [
    None,
    "",
    f"é {KEY} and {KEY[:12]}",
    'Password = "hunter2hunter2", token:short, API-KEY=aaaaaaaaaaaaaa apiKey: bbbbbbbbbbbbbb',
    "password:token:abcdefghijklmnop toKen=abcdefghijklmnop",
    "deadbeefdeadbeef DEADBEEFDEADBEEF 0123456789abcdef0 " * 3,
    "ghp_" + "a1B2" * 9 + " -----BEGIN RSA PRIVATE KEY-----",
    "tok\0en = abcdefghijklmnop",
]


def plain_scan(text):
    found = [(m.start(), n, rule.kind, m.end()) for n, rule in enumerate(RULES) for m in re.finditer(rule.pattern, text or "", re.ASCII) if len(m[rule.group]) >= rule.shortest]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_spans_equal_a_full_scan(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in docs.select("doc_id", secrets.secret_spans(docs.text, RULES).alias("spans")).collect()}
    assert found == {i: plain_scan(text) for i, text in enumerate(TEXTS)}
    assert {"assign", "access", "hex", "github", "private_key"} <= {s[0] for spans in found.values() for s in spans}


@settings(max_examples=200, deadline=None)
@given(st.data())
def test_queries_allow_every_match(data):
    rule = data.draw(st.sampled_from(RULES))
    text = data.draw(st.from_regex(re.compile(rule.pattern, re.ASCII), alphabet=st.sampled_from(string.printable))).encode()
    index = secrets.TrigramIndex([secrets.trigram_query(r.pattern) for r in RULES])
    assert 1 in index.candidates(secrets.trigram_query(rule.pattern), index.postings([b"", text, b"other"]))


def test_queries_name_mandatory_trigrams_only():
    query = lambda pattern: {frozenset(x) for x in secrets.trigram_query(pattern)}
    assert query("[0-9a-f]+") == query("ab") == query("(abc)?") == set()
    assert query("x(abc|de+f)yzzy") == {frozenset({"yzz", "zzy"})}
    assert query("ab?c[de]f") == {frozenset(x) for x in ({"abc", "bcd", "cdf"}, {"abc", "bce", "cef"}, {"acd", "cdf"}, {"ace", "cef"})}


def test_masking_keeps_all_documents_and_columns(spark):
    docs = spark.createDataFrame([(i, text, "own", None if text is None else len(text)) for i, text in enumerate(TEXTS)], "doc_id long, text string, spans string, n_chars long")
    clean = secrets.without_secrets(docs)
    assert clean.columns == docs.columns
    rows = {r["doc_id"]: r for r in clean.collect()}
    assert rows[0]["text"] is None and rows[1]["text"] == "" and rows[2]["text"] == f"é [SECRET] and {KEY[:12]}"
    assert all(r["text"] is None or r["n_chars"] == len(r["text"]) for r in rows.values())
    assert not any(plain_scan(r["text"]) for r in rows.values())


#: The body of a made-up private key: random letters in lines of 64, the last one short.
BODY = ["".join(random.Random(n).choices(string.ascii_letters + string.digits + "+/", k=64)) for n in range(12)] + ["x7Qa/w=="]


@pytest.mark.parametrize("end", ["\n-----END RSA PRIVATE KEY-----", ""], ids=["whole", "without its end"])
@pytest.mark.parametrize("between", ["\n", "\r\n", "\\n", " ", "\n    ", "\n> ", '\\n" +\n  "'])
@pytest.mark.parametrize("head", ["", "\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C3D\n"])
def test_nothing_of_a_private_key_remains(head, between, end):
    key = "-----BEGIN RSA PRIVATE KEY-----" + head + between + between.join(BODY) + end
    scanner = secrets.Scanner(RULES)
    for text in (f"Before it.\n{key}\nAfter it, more text.", f"Before it.\n{key}\n{key}\nAfter it, more text."):
        clean = secrets.mask(text, scanner.spans([text])[0])
        assert clean.replace("[SECRET]", "").split() == "Before it. After it, more text.".split()


def test_keys_cut_short_and_lines_without_a_key():
    scanner = secrets.Scanner(RULES)
    clean = lambda text: secrets.mask(text, scanner.spans([text])[0])
    begin = "-----BEGIN PRIVATE KEY-----"
    assert clean(f"{begin}\n{BODY[0]}\n{BODY[1][:9]}") == clean(f"{begin}\n{BODY[0][:9]}") == "[SECRET]"
    assert clean(f"{begin}\nis how\na key starts - {begin}\n\nText") == "[SECRET]\nis how\na key starts - [SECRET]"
    assert clean(f"A key starts with {begin}, then come\nlines") == "A key starts with [SECRET], then come\nlines"
