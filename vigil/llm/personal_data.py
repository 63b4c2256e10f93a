"""Personal data in texts, found by labelers that check one another.

E-mail and IP addresses, card and phone numbers with an exact form are always
found. Names and other numbers are only candidates: labelers look at a
candidate's form, at lists of known words and at its context, and vote for or
against it. How reliable each labeler is follows from how often it agrees with
the others (expectation maximisation). The votes, weighted so, label all
candidates for a last classifier, which judges them by their shape and the words
around them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.llm.tables import in_small_batches, saved, table

Span = tuple[str, int, int]
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "name", "number")

LOCAL = "[A-Za-z0-9._%+-]"
_LOCAL_RUN = re.compile(rf"{LOCAL}*+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match of the next three starts where a run of digits does, so none is tried from inside a run.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * 2 for d in number[-2::-2]]
    return (sum(map(int, number[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Each @ with a domain after it and letters before it, back to where these begin."""
    end = 0
    for at in re.finditer("@", text):
        if at.start() >= end and (domain := _DOMAIN.match(text, at.end())):
            start = at.start()
            while start > end and (run := len(_LOCAL_RUN.search(text, max(end, start - 100), start)[0])):
                start -= run
            if start < at.start():
                yield "email", start, (end := domain.end())


def base_spans(text: str) -> list[Span]:
    """Spans with an exact form, by kind, then start. Non-overlapping from the left within a kind."""
    found = list(emails(text))
    small = lambda part: len(part.lstrip("0")) < 4 and int(part[-3:]) < 256
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(small, m[0].split(".")))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(number := digits(m[0])) <= 19 and luhn(number)]
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]


#: Candidates: two or three capitalised words; a solid block of digits, or groups of them.
_CAPITALISED = r"[A-Z][a-zà-öø-ÿ]+"
CANDIDATES = {
    "name": re.compile(rf"\b{_CAPITALISED}(?:[ -]{_CAPITALISED}){{1,2}}\b"),
    "number": re.compile(r"(?<![\w.-])(?:[0-9]{7,19}|\(?[0-9]{2,4}\)?(?:[ ./-]{1,2}[0-9]{2,4}){2,4})(?![\w-])"),
}

words = lambda text: frozenset(text.split())
#: Common given names.
GIVEN_NAMES = words(
    "Alexander Alice Ana Andrea Andreas Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Christian Claire Claudia Daniel David Elena Elizabeth "
    "Emily Emma Fernando Francisco François George Hans Isabel Jacques James Jean Jennifer John José Juan Julia Karen Karl Klaus Laura Linda Lucía Luis "
    "Manuel Maria María Marie Martin Mary Michael Miguel Monika Nicolas Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sabine Sarah Sophie "
    "Stefan Susan Thomas Ursula William Wolfgang"
)
#: Capitalised words of places, institutions and dates.
NOT_NAMES = words(
    "Academy Airport April August Avenue Bank Bay City College Company Council County December Department February Friday Hotel House Institute "
    "International Island January July June Lake March May Monday Mount Museum National New North November October Park River Road Royal San Santa "
    "Saturday School September Sea South Square State States Street Sunday The Thursday Tuesday United University Wednesday West"
)
#: Words before personal data, and before numbers or names of other things.
PERSONAL_CUES = words(
    "account birth born call card cell client conto contact cuenta dear dr frau herr iban konto llamar madame mobile monsieur mr mrs ms name named "
    "nombre nom passport patient phone señor señora signed sr sra ssn tel telefon telephone teléfono téléphone tarjeta carte karte"
)
OTHER_CUES = words("article chapter isbn figure invoice issn item order page part price release section table version volume año band année jahr seite página")
_DATE = re.compile(r"(?:19|20)[0-9]{2}[./ -]{1,2}[0-9]{2}[./ -]{1,2}[0-9]{2}|[0-9]{2}[./ -]{1,2}[0-9]{2}[./ -]{1,2}(?:19|20)[0-9]{2}")
_FORM = re.compile(r"[0-9]{13,19}|\(?[0-9]{3}\)?[ -]{1,2}[0-9]{3}[ -][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{4}(?:[ -][0-9]{4}){3}")


def by_form(kind: str, span: str, before: list[str]) -> int:
    if kind == "name":
        return 0
    return -1 if _DATE.fullmatch(span) else int(bool(_FORM.fullmatch(span)))


def by_word_list(kind: str, span: str, before: list[str]) -> int:
    parts = set(re.split("[ -]", span))
    return -1 if parts & NOT_NAMES else int(bool(parts & GIVEN_NAMES))


def by_context(kind: str, span: str, before: list[str]) -> int:
    near = set(before[-3:])
    return int(bool(near & PERSONAL_CUES)) - int(bool(near & OTHER_CUES))


def by_check_digit(kind: str, span: str, before: list[str]) -> int:
    return int(kind == "number" and len(number := digits(span)) > 12 and luhn(number))


#: Each says 1 for personal data, -1 against it, or 0 for nothing.
LABELERS: tuple[Callable[[str, str, list[str]], int], ...] = (by_form, by_word_list, by_context, by_check_digit)

#: Numbers of features that the last classifier tells apart.
FEATURES = 1 << 12
_WORD = re.compile(r"\w+")


def feature_number(kind: str, feature: str) -> int:
    return crc32(f"{kind} {feature}".encode()) % FEATURES


def features(kind: str, span: str, before: list[str], after: list[str]) -> list[int]:
    """A candidate's kind, shape, words and nearest other words, as numbers below ``FEATURES``."""
    shape = re.sub("[0-9]", "0", re.sub("[^\\W0-9]+", "a", span))
    near = [f"{place} {word}" for place, word in (("before", before[-1:]), ("after", after[:1]))]
    near += re.findall("[^\\W0-9]+", span.lower())
    return [feature_number(kind, feature) for feature in ("", shape, *near)]


def candidates(text: str, taken: list[Span]) -> list[tuple[str, int, int, list[int], list[int]]]:
    """Names and numbers outside the spans already ``taken``, with votes and features."""
    covered = sorted((start, end) for _, start, end in taken)
    starts = [start for start, _ in covered]
    ends = np.maximum.accumulate([end for _, end in covered]) if covered else []
    found = []
    for kind, pattern in CANDIDATES.items():
        for m in pattern.finditer(text):
            before_end = np.searchsorted(starts, m.end())
            if before_end and ends[before_end - 1] > m.start():
                continue
            before = _WORD.findall(text[max(0, m.start() - 40) : m.start()].lower())
            votes = [labeler(kind, m[0], before) for labeler in LABELERS]
            if any(votes):
                after = _WORD.findall(text[m.end() : m.end() + 20].lower())
                found.append((kind, *m.span(), votes, features(kind, m[0], before, after)))
    return found


_SPAN = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_FOUND = pa.struct(
    [
        ("base", pa.list_(pa.struct(_SPAN))),
        ("candidates", pa.list_(pa.struct([*_SPAN, ("votes", pa.list_(pa.int32())), ("features", pa.list_(pa.int32()))]))),
    ]
)
_SPAN_DDL = "kind:string,start:long,end:long"
FOUND_TYPE = f"struct<base:array<struct<{_SPAN_DDL}>>,candidates:array<struct<{_SPAN_DDL},votes:array<int>,features:array<int>>>>"


def scanned(text: Column) -> Column:
    """Base spans and candidates of each whole text; a null text has none."""

    @F.arrow_udf(FOUND_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            base = base_spans(text or "")
            more = candidates(text or "", base)
            names = [name for name, _ in _SPAN]
            rows.append({"base": [dict(zip(names, s)) for s in base], "candidates": [dict(zip([*names, "votes", "features"], c)) for c in more]})
        return pa.array(rows, _FOUND)

    return scan.asNondeterministic()(text)


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """How often each labeler is right when it votes, and how likely each pattern of votes means personal data.

    Expectation maximisation from the belief that labelers are right in 4 of 5
    votes, which weighs as much as 10 votes; so a labeler that nobody contradicts
    or confirms keeps that rate.
    """
    right = np.full(patterns.shape[1], 0.8)
    for _ in range(rounds):
        likely = 1 / (1 + np.exp(-patterns @ np.log(right / (1 - right))))
        agrees = np.where(patterns > 0, likely[:, None], np.where(patterns < 0, 1 - likely[:, None], 0))
        right = (8 + counts @ agrees) / (10 + counts @ (patterns != 0))
    return right, likely


def feature_weights(found: DataFrame) -> np.ndarray:
    """What each feature adds to the log-odds of a candidate, from all candidates and their votes.

    One row for each pattern of votes and one for each feature reach the driver.
    """
    voted = found.groupBy("kind", "votes").agg(F.count("*").alias("n")).collect()
    labels = []
    for kind in CANDIDATES:
        own = [r for r in voted if r["kind"] == kind]
        if own:
            _, likely = reliabilities(np.array([r["votes"] for r in own]), np.array([r["n"] for r in own]))
            labels += [(kind, r["votes"], float(p)) for r, p in zip(own, likely)]
    labeled = found.join(F.broadcast(found.sparkSession.createDataFrame(labels, "kind string, votes array<int>, likely double")), ["kind", "votes"])
    sums = labeled.select("likely", "kind", F.explode("features").alias("feature")).groupBy("kind", "feature").agg(F.sum("likely").alias("yes"), F.count("*").alias("n"))
    sums = sums.collect()
    usual = {r["kind"]: r["yes"] / r["n"] for r in sums if r["feature"] == feature_number(r["kind"], "")}
    weights = np.zeros(FEATURES)
    for r in sums:
        p = usual[r["kind"]]
        prior = np.log(p / (1 - p))
        # Rare features count for little: each starts with two candidates of the usual kind.
        more = np.log((r["yes"] + 2 * p) / (r["n"] - r["yes"] + 2 * (1 - p))) - prior
        weights[r["feature"]] += prior if r["feature"] == feature_number(r["kind"], "") else more
    return weights


def personal_data(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and ``spans`` (kind, start, end in characters, end exclusive) of each document, by kind, then start.

    Null and empty texts have no spans; repeated rows are judged alike. The last
    classifier is learned from the candidates of all documents together, so a
    candidate may be judged differently among other documents; base spans never are.
    """
    rows = in_small_batches(documents).select(F.col(key).alias(key), scanned(F.col("text")).alias("found"))
    rows = saved(rows.select(key, "found.*"), "personal-data")
    found = rows.select(F.explode("candidates").alias("c")).select("c.*")
    weights = np.zeros(FEATURES) if found.isEmpty() else feature_weights(found)

    @F.arrow_udf(T.ArrayType(T.BooleanType()))
    def accepted(lists: pa.Array) -> pa.Array:
        return pa.array([[bool(weights[f].sum() > 0) for f in features] for features in lists.to_pylist()], pa.list_(pa.bool_()))

    judged = rows.withColumn("accepted", accepted(F.col("candidates.features")))
    more = F.transform(F.filter("candidates", lambda c, i: F.col("accepted")[i]), lambda c: F.struct(*[c[name].alias(name) for name, _ in _SPAN]))
    return judged.select(key, F.concat("base", more).alias("spans"))


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of the four base kinds, a digest of their spans, and all spans."""
    rows = personal_data(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))), 256)
    return rows.select("doc_id", *map(count, BASE_KINDS), digest.alias("base_sha256"), joined(F.col("spans")).alias("spans"))
