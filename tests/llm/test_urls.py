import itertools
import math
import random
import string

from pyspark.sql import functions as F

from vigil.llm import urls

CASES = {
    None: ("", "", None),
    "": ("", "", None),
    "no scheme.com/en/": ("", "", None),
    "http://Www.Example.COM/en/1?q=http://x/y#z": ("www.example.com", "/en/1", "www.example.com/en/"),
    "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
    "https://x.com": ("x.com", "", None),
    "https://x.com?a/b": ("x.com", "", None),
    "ftp://a.net/es/2": ("a.net", "/es/2", "net/es/"),
    "http://É.net/\nfr/": ("É.net", "/\nfr/", None),
    "://": ("", "", None),
}


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(i, url, "<p>text</p>") for i, url in enumerate(CASES)], "page_id long, url string, html string")
    nothing_known = spark.createDataFrame([], "url string, blocked boolean")
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge_urls(pages, examples=nothing_known).collect()}
    for i, want in enumerate(CASES.values()):
        assert rows[i] == (*want, urls.RULES.get(want[2], "allow"))
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_joined_names_are_split():
    words = {"free": 50, "casino": 20, "online": 40, "the": 500, "on": 300, "line": 10}
    split = urls.Segmenter({w: math.log(n / 1000) for w, n in words.items()}).split
    assert split("freecasinoonline") == ["free", "casino", "online"]
    assert split("theqzxon") == ["the", "qzx", "on"] and split("") == []


PAGES = "page_id long, url string, html string"


def made_up_hosts(n, seed):
    """Names of joined words, to be blocked or not, of which no list names any."""
    draw = random.Random(seed)
    bad, good = "win cash bonus lucky prize free".split(), "garden news river school music travel".split()
    blocked = [draw.random() < 0.4 for _ in range(n)]
    return [("".join(draw.sample(bad if b else good, 2) + draw.sample(bad + good, 1)), b) for b in blocked], " ".join((bad + good) * 50)


def test_model_finds_held_out_hosts(spark):
    hosts, text = made_up_hosts(300, 2)
    examples = spark.createDataFrame([(f"http://{h}.org/", b) for h, b in hosts[:200]], "url string, blocked boolean")
    pages = spark.createDataFrame([(i, f"http://{h}.org/", text) for i, (h, _) in enumerate(hosts[200:])], PAGES)
    verdicts = {r["page_id"]: r["verdict"] == "block" for r in urls.judge_urls(pages, {}, examples).collect()}
    assert len(verdicts) == 100
    assert sum(verdicts[i] == b for i, (_, b) in enumerate(hosts[200:])) >= 90


def test_rules_teach_the_model(spark):
    """Hosts that no rule names are judged like those with similar words that one does."""
    hosts, text = made_up_hosts(300, 3)
    rules = {f"{h}.org/": "block" if b else "allow" for h, b in hosts[:40]}
    pages = spark.createDataFrame([(i, f"http://{h}.org/", text) for i, (h, _) in enumerate(hosts)], PAGES)
    rows = {r["page_id"]: r for r in urls.judge_urls(pages, rules).collect()}
    unknown = [(rows[i]["verdict"] == "block", b) for i, (_, b) in enumerate(hosts) if rows[i]["rule"] is None]
    assert len(unknown) > 200 and sum(x == b for x, b in unknown) >= 0.9 * len(unknown)


def test_long_words_long_urls_and_repeated_rows(spark):
    german = "rindfleischetikettierungsgesetz"
    text = f"{german} wort " * 3
    odd = [(1, f"http://wort{german}.de/", text), (1, f"http://wort{german}.de/", text), (2, "http://x.de/" + "a" * 1_000_000, ""), (3, "http://x.de/" + "wort/" * 100_000, None)]
    pages = spark.createDataFrame(odd, PAGES)
    assert sorted((r["page_id"], r["verdict"]) for r in urls.judge_urls(pages).collect()) == [(1, "allow"), (1, "allow"), (2, "allow"), (3, "allow")]
    found = pages.select(F.lit(0).cast("long").alias("part"), "page_id", urls.host_of(F.col("url")).alias("host"), urls.path_of(F.col("url")).alias("path"))
    words = {r["page_id"]: r["words"] for r in urls.split_urls(found, urls.word_counts(pages.select("html"))).collect()}
    assert set(words[1]) >= {german, "wort"} and "a" * 1_000_000 in words[2] and "wort" in words[3]


def test_rare_words_split_names_too(spark):
    """However many other words are more frequent, a word of the texts is known."""
    letters = string.ascii_lowercase
    common = ["q" + "".join(x) for x in itertools.islice(itertools.product(letters, repeat=4), 60_000)]
    rare = ["zymurgy", "xylophone", "yachting"]
    texts = [" ".join(common), " ".join(common), " ".join(rare)]
    pages = spark.createDataFrame([(i, "http://zymurgyxylophoneyachting.org/", text) for i, text in enumerate(texts)], "page_id long, url string, html string")
    found = pages.select(F.lit(0).cast("long").alias("part"), "page_id", urls.host_of(F.col("url")).alias("host"), urls.path_of(F.col("url")).alias("path"))
    split = urls.split_urls(found, urls.word_counts(pages.select("html")))
    assert {tuple(r["words"]) for r in split.collect()} == {("org", *sorted(rare))}


def test_words_deep_in_paths_count(spark):
    blocked = [f"http://casino{'abcdefghij'[i]}.org/en/play/lucky-bonus-spins" for i in range(10)]
    others = [f"http://garden{'abcdefghijklmnopqrst'[i]}.org/en/read/river-school-news" for i in range(20)]
    text = "casino garden org en play read lucky bonus spins river school news plain"
    examples = spark.createDataFrame([(url, url in blocked) for url in blocked + others], "url string, blocked boolean")
    pages = spark.createDataFrame([(1, "http://plain.org/en/x/lucky-bonus-spins", text), (2, "http://plain.org/en/x/river-news", text)], PAGES)
    verdicts = {r["page_id"]: r["verdict"] for r in urls.judge_urls(pages, {}, examples).collect()}
    assert (verdicts[1], verdicts[2]) == ("block", "allow")
