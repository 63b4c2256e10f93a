import re

from vigil.llm import quality

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


TEXTS = [
    None,
    "",
    " \n\t\x0b\x0c\r ",
    "é漢😀 #a <b> $%&|*",
    "a b c a b c a",
    "x x x x x",
    "same line\nsame line\n\n \nsame line \nother",
    "a b c\x1fd",
    " ".join(f"w{i}" for i in range(60)),
    "go on " * 200,
]


def test_counts_equal_brute_force(spark):
    rows = [(i, text, "h") for i, text in enumerate(TEXTS)]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = {r["document"]["doc_id"]: tuple(r["counts"]) for r in judged.collect()}
    assert found == {i: plain_counts(text) for i, text in enumerate(TEXTS)}


def test_hosts_are_judged_with_a_prior(spark):
    good, bad = " ".join(f"word{i}" for i in range(80)), "buy now"
    rows = [("good", good)] * 60 + [("good", bad)] * 3 + [("bad", bad)] * 55 + [("bad", good)] * 5
    rows += [("mixed", good)] * 50 + [("mixed", bad)] * 10 + [("new", good), ("new", bad)] + [(None, good)] * 20
    # Columns with the operator's own names keep their values.
    docs = spark.createDataFrame([(i, text, host, i, "mine") for i, (host, text) in enumerate(rows)], "doc_id long, text string, source string, kept long, counts string")
    kept = quality.kept_documents(docs)
    assert kept.columns == docs.columns
    assert {(r["source"], r["counts"]) for r in kept.collect()} == {(h, "mine") for h in ("good", "mixed", "new", None)}
    assert kept.where("kept = doc_id").count() == 60 + 50 + 1 + 20


def test_empty_table_and_hosts_without_failures(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert quality.judge(docs).count() == 0
    good = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(1, good, "a"), (2, good, "b")], docs.schema)
    assert quality.kept_documents(docs).count() == 2
