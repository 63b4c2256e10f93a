"""URL filters: rules for known hosts, a word model for the rest.

Host names often join words without a separator. A unigram model of the words
in page texts splits them, and naive Bayes scores the words of host and path. It
learns from URLs whose verdict is known: those that the rules judge, or examples
of the caller. Neither model is ever held whole: each group of URLs gets the part
it needs.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tables import saved, table

#: URLs that share a part of the models, on average.
GROUP = 5_000
#: Runs of more letters are no joined names but words of their own.
LONGEST_NAME = 250

#: Rules in the form host/path, and their verdicts.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: Made-up URLs of usual kinds of sites, from which the model learns when no rule says enough.
BLOCKED_EXAMPLES = """
best-online-casino.com/bonus casino-royal-slots.org/play poker-and-black-jack.net/tables sports-betting-tips.com/odds live-bets.org/football jackpot-lottery.net/win free-spins-bonus.com/slots
adult-video-chat.org/rooms hot-adult-dating.net/profiles free-porn-videos.com/tube sex-cams-online.org/live escorts-in-the-city.net/girls xxx-movies.com/adult cheap-pills-online.org/viagra
discount-pharmacy.net/pills buy-viagra-cheap.com/order weight-loss-pills.org/offer ads-tracker.net/click popup-ads.com/banner tracking-pixel.org/ads click-bait-ads.net/redirect spam-links.com/farm
link-farm.org/backlinks cheap-backlinks.net/spam warez-download.com/crack free-keygens.org/serial torrent-movies.net/crack replica-watches.com/cheap payday-loans-fast.org/apply win-a-free-phone.net/prize
""".split()
ALLOWED_EXAMPLES = """
city-library.com/books daily-news.org/politics weather-report.net/today cooking-at-home.com/soup garden-plants.org/roses school-of-music.net/courses history-museum.com/visit
local-football-club.org/results travel-guide.net/paris mountain-hikes.com/trails university-physics.org/research open-source-tools.net/docs learn-programming.com/tutorial childrens-hospital.org/health
family-doctor.net/advice book-reviews.com/novels film-festival.org/program art-gallery.net/exhibition car-repair-shop.com/service train-schedule.org/stations city-council.net/meetings
farmers-market.com/vegetables bird-watching.org/species astronomy-club.net/stars math-forum.com/questions language-learning.org/course photography-blog.net/camera bike-routes.com/maps chess-club.org/games
wood-working.net/projects science-teacher.com/lessons old-town-hotel.org/rooms village-church.net/events pet-health.com/dogs home-insulation.org/guide recycling-center.net/hours
""".split()


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or a parent domain of it and whose path begins ``path``; else null."""

    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)

    return F.coalesce(*[F.when(fits(rule), rule) for rule in sorted(rules, key=lambda r: (-len(r), r))], F.lit(None).cast("string"))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over the visible text of all ``texts`` (one column of HTML), counted in each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column(0).to_pylist():
                found.update(re.findall(r"[a-z]+", re.sub(r"<[^>]*>", " ", text or "").lower()))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Segmenter:
    """Splits joined words where their probabilities multiply to the most (Viterbi).

    An unknown word is as likely as one seen once, and ten times less for every letter.
    """

    chances: dict[str, float]
    #: Log probability of a word seen once; by default that of the rarest of ``chances``.
    unknown: float | None = None
    #: Letters of the longest known word.
    longest: int = 24

    def __post_init__(self) -> None:
        if self.unknown is None:
            self.unknown = min(self.chances.values(), default=0.0)
        self.known: dict[str, list[str]] = {}

    def chance(self, word: str) -> float:
        return self.chances.get(word, self.unknown - len(word) * math.log(10))

    def split(self, name: str) -> list[str]:
        if len(name) > LONGEST_NAME:
            return [name]
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            best.append(max((best[start][0] + self.chance(name[start:end]), start) for start in range(max(0, end - self.longest), end)))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    def words(self, text: str) -> list[str]:
        """Words of a host or path: its runs of letters, each split."""
        if text not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[text] = [word for name in re.findall(r"[a-z]+", text.lower()) for word in self.split(name)]
        return self.known[text]


def possible_words(host: str, path: str, longest: int) -> set[str]:
    """Every stretch of letters in host and path that may be a known word."""
    names = {name for name in re.findall(r"[a-z]+", f"{host} {path}".lower()) if len(name) <= LONGEST_NAME}
    return {name[start:end] for name in names for start in range(len(name)) for end in range(start + 1, min(len(name), start + longest) + 1)}


def with_model(rows: DataFrame, columns: list[str], words_of: Callable[..., Iterable[str]], model: DataFrame, result: Callable[[dict[str, float], pa.Table], pa.Table], schema: str) -> DataFrame:
    """``result`` of each group of ``rows`` (by ``part``) and the part of ``model`` (word, value) that it needs.

    ``words_of`` names the words a row needs, from its ``columns``. A group asks for
    each word once, so common words don't pile up anywhere.
    """

    def needs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, *values = (column.to_pylist() for column in batch.columns)
            found = list({(p, word) for p, *row in zip(part, *values) for word in words_of(*row)})
            for at in range(0, len(found), 100_000):
                parts, words = zip(*found[at : at + 100_000])
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(words, pa.string())], names=["part", "word"])

    def join(group: pa.Table, known: pa.Table) -> pa.Table:
        return result(dict(zip(known["word"].to_pylist(), known["value"].to_pylist())), group)

    needed = rows.select("part", *columns).mapInArrow(needs, "part long, word string").distinct().join(model, "word").select("part", "word", "value")
    return rows.groupBy("part").cogroup(needed.groupBy("part")).applyInArrow(join, schema)


def split_urls(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """``urls`` (with part, host and path) with the different ``words`` of each."""
    seen = counts.agg(F.sum("n").alias("total"), F.min("n").alias("least"), F.max(F.length("word")).alias("longest")).first()
    total, unknown, longest = seen["total"] or 1, math.log((seen["least"] or 1) / (seen["total"] or 1)), min(seen["longest"] or 1, LONGEST_NAME)

    def split(chances: dict[str, float], group: pa.Table) -> pa.Table:
        segmenter = Segmenter(chances, unknown, longest)
        words = [sorted({*segmenter.words(host), *segmenter.words(path)}) for host, path in zip(group["host"].to_pylist(), group["path"].to_pylist())]
        return group.append_column("words", pa.array(words, pa.list_(pa.string())))

    chances = counts.select("word", F.log(F.col("n") / F.lit(total)).alias("value"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in urls.schema)
    return with_model(urls, ["host", "path"], lambda host, path: possible_words(host, path, longest), chances, split, f"{schema}, words array<string>")


def train(examples: DataFrame, smoothing: float = 0.1) -> tuple[float, DataFrame]:
    """Multinomial naive Bayes from ``examples``: a row (host, blocked, word) for each different word of a host and its paths.

    Returns the log odds that a host is to be blocked and, for each word, what it
    adds to them: ``word`` and ``value``. A host without words has one row with a
    null word.
    """
    number = lambda blocked: F.sum((F.col("blocked") == blocked).cast("long"))
    hosts = examples.select("host", "blocked").distinct().agg(number(True).alias("bad"), number(False).alias("good")).first()
    words = examples.where("word IS NOT NULL").groupBy("word").agg(number(True).alias("bad"), number(False).alias("good"))
    total = words.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count("*").alias("n")).first()
    if not total["n"]:
        return -math.inf, words.select("word", F.lit(0.0).alias("value"))
    bad, good = (math.log(x + smoothing * total["n"]) for x in (total["bad"], total["good"]))
    value = F.log(F.col("bad") + smoothing) - bad - F.log(F.col("good") + smoothing) + good
    return math.log((hosts["bad"] + smoothing) / (hosts["good"] + smoothing)), words.select("word", value.alias("value"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, examples: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every page (page_id, url, html).

    A page is blocked by its rule if it has one, else if that is the likelier
    class. The model learns from ``examples`` (url, blocked), or without them from
    the pages that rules judge: which words of hosts and whole paths go with
    blocking. Each word counts once for a host and verdict, however many pages
    there are. Null and odd URLs have no words and are allowed; without any example
    all are. Repeated rows are judged alike.
    """
    session = pages.sparkSession
    parts = max(-(-pages.count() // GROUP), 4 * int(session.conf.get("spark.sql.shuffle.partitions")))
    place = host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    verdict = lambda rule: F.coalesce(*[F.when(rule == name, given) for name, given in rules.items()], F.lit(None).cast("string"))
    urls = pages.select("page_id", *place, F.lit(True).alias("page"))
    if examples is None:
        urls = urls.withColumn("blocked", verdict(matching_rule(F.col("host"), F.col("path"), rules)) == "block")
    else:
        urls = urls.withColumn("blocked", F.lit(None).cast("boolean")).unionByName(examples.select(*place, "blocked", F.lit(False).alias("page")), allowMissingColumns=True)
    urls = urls.select(F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(parts)).alias("part"), "*")
    texts = pages.select("html") if examples is None else pages.select("html").unionAll(examples.select("url"))
    split = saved(split_urls(urls, saved(word_counts(texts), "word-counts")), "url-words")
    # A host may have any number of pages, so their words are never gathered in one row.
    known = split.where("host <> '' AND blocked IS NOT NULL").select("host", "blocked", F.explode_outer("words").alias("word")).distinct()
    prior, weights = train(saved(known, "example-words"))
    split = split.where("page")

    def score(weights: dict[str, float], group: pa.Table) -> pa.Table:
        scores = [prior + sum(weights.get(word, 0.0) for word in words) if host else -math.inf for host, words in zip(group["host"].to_pylist(), group["words"].to_pylist())]
        return group.select(["page_id", "host", "path"]).append_column("score", pa.array(scores, pa.float64()))

    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, host string, path string, score double"
    scored = with_model(split.select("part", "page_id", "host", "path", "words"), ["words"], lambda words: words, weights, score, schema)
    judged = scored.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.select("page_id", "host", "path", "rule", F.coalesce(verdict(F.col("rule")), F.when(F.col("score") > 0, "block"), F.lit("allow")).alias("verdict"), "score")


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page; the rules here say nothing about other hosts, so the model learns from the examples above."""
    examples = [(f"http://{url}", url in BLOCKED_EXAMPLES) for url in BLOCKED_EXAMPLES + ALLOWED_EXAMPLES]
    return judge_urls(table(spark, folder, "pages"), examples=spark.createDataFrame(examples, "url string, blocked boolean"))
