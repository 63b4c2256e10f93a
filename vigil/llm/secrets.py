"""Secret scans with a trigram index.

From each rule's pattern follows which trigrams a text must hold for the rule
to match: a Boolean query. Blocks of documents are indexed by the trigrams that
occur in any query; the queries pick the documents worth searching, and the
patterns are run on those alone. Rules that need no trigram search every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tables import in_small_batches, table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    shortest: int = 0
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]+", 16),
)
#: What may stand between the lines of a key: line ends, also as escapes, and the marks of quotes, comments, lists and joined strings.
_BETWEEN = r"""(?:[\s"'`>#*|,;+]|\\+[nrt]|//|-(?!-))*+"""
_BASE64 = "[A-Za-z0-9+/]"
#: A private key to its END line. Without one, to the end of its base64 lines: long ones, a short one and a checksum.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]+|-(?!----))*+-----END [A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:{_BETWEEN}(?:Proc-Type|DEK-Info|Version|Comment):[^\n\\]*+)*+"
    rf"(?:(?:{_BETWEEN}{_BASE64}{{16,}}+=*+)++(?:{_BETWEEN}{_BASE64}++(?:=++|(?=\s*(?:[\n\\\"']|\Z))))?+(?:{_BETWEEN}={_BASE64}{{4}})?+"
    rf"|{_BETWEEN}{_BASE64}++\Z)?+)"
)
#: Formats that providers document for their keys.
PROVIDER_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[sr]k_live_[A-Za-z0-9]{20,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", PRIVATE_KEY),
)

#: A query: trigrams that must all occur, in one of several alternatives. No alternatives: nothing is known.
Query = frozenset[frozenset[str]]


def _strings(items, most: int = 16) -> set[str] | None:
    """All strings that a part of a pattern matches, in lower case, if they are few."""
    found = {""}
    for kind, value in items:
        if kind is op.LITERAL:
            more = {chr(value).lower()}
        elif kind is op.SUBPATTERN:
            more = _strings(value[3])
        elif kind is op.BRANCH:
            parts = [_strings(x) for x in value[1]]
            more = None if None in parts else set().union(*parts)
        elif kind is op.IN and all(x[0] is op.LITERAL for x in value):
            more = {chr(x[1]).lower() for x in value}
        elif kind is op.MAX_REPEAT and value[1] <= 2 and (part := _strings(value[2])) is not None:
            more = {"".join(x) for n in range(value[0], value[1] + 1) for x in product(part, repeat=n)}
        else:
            more = None
        if more is None or len(found) * len(more) > most:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> Query:
    """Which trigrams a text in lower case must hold to match ``pattern``; the most selective run of its literal parts decides."""
    best, run = None, []
    for item in [*_parser.parse(pattern), (None, None)]:
        longer = _strings([*run, item]) if item[0] is not None else None
        if longer is not None:
            run.append(item)
            continue
        strings = _strings(run) or {""}
        if min(map(len, strings)) >= 3 and (best is None or min(map(len, strings)) > min(map(len, best))):
            best = strings
        run = [item] if item[0] is not None and _strings([item]) is not None else []
    return frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in best or ())


class TrigramIndex:
    """For each trigram of some queries, the documents of a block that hold it."""

    SLICE = 1 << 20

    def __init__(self, queries: list[Query]) -> None:
        self.numbers = {t: n for n, t in enumerate(sorted({t for query in queries for part in query for t in part}), 1)}
        self.codes = np.zeros(1 << 24, np.uint16)
        for trigram, n in self.numbers.items():
            for letters in product(*({c, c.upper()} for c in trigram)):
                a, b, c = "".join(letters).encode()
                self.codes[a << 16 | b << 8 | c] = n

    def postings(self, texts: list[bytes]) -> np.ndarray:
        """A row of flags for each trigram, a column for each text."""
        found = np.zeros((len(self.numbers) + 1, len(texts)), bool)
        block = np.frombuffer(b"\0\0".join(texts) + b"\0\0", np.uint8)
        ends = np.cumsum([len(text) + 2 for text in texts])
        for start in range(0, len(block) - 2, self.SLICE):
            part = block[start : start + self.SLICE + 2].astype(np.uint32)
            number = self.codes[part[:-2] << 16 | part[1:-1] << 8 | part[2:]]
            at = np.nonzero(number)[0]
            found[number[at], np.searchsorted(ends, at + start, side="right")] = True
        return found

    def candidates(self, query: Query, postings: np.ndarray) -> np.ndarray:
        """Numbers of the texts that the query allows: all of them if it names no trigram."""
        if not query:
            return np.arange(postings.shape[1])
        return np.nonzero(np.any([np.all([postings[self.numbers[t]] for t in part], axis=0) for part in query], axis=0))[0]


def matches(rule: Rule, pattern: re.Pattern, text: str) -> list[tuple[str, int, int]]:
    """Non-overlapping matches from the left, without those that are too short."""
    return [(rule.kind, *m.span()) for m in pattern.finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.shortest]


class Scanner:
    """The rules, ready to scan batches of texts."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = [(rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern)) for rule in rules]
        self.index = TrigramIndex([query for _, _, query in self.rules])

    def spans(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """For each text its spans by start, then by order of the rules."""
        postings = self.index.postings([text.encode() for text in texts])
        found: list[list] = [[] for _ in texts]
        for rule, pattern, query in self.rules:
            for i in self.index.candidates(query, postings):
                found[i] += matches(rule, pattern, texts[i])
        return [sorted(spans, key=lambda span: span[1]) for spans in found]


def secret_spans(text: Column, rules: tuple[Rule, ...]) -> Column:
    """Spans ``kind``, ``start``, ``end`` (in characters, end exclusive) of each text; none in a null text."""
    names = ("kind", "start", "end")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(rules)
        for batch in batches:
            found = scanner.spans([text or "" for text in batch.to_pylist()])
            yield pa.array([[dict(zip(names, span)) for span in spans] for spans in found], kind)

    return scan.asNondeterministic()(text)


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with ``[SECRET]`` in place of each span; overlapping spans become one."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def masked(text: Column, rules: tuple[Rule, ...]) -> Column:
    """Each text with its secrets masked; null stays null."""

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(rules)
        for batch in batches:
            texts = batch.to_pylist()
            found = scanner.spans([text or "" for text in texts])
            yield pa.array([mask(text, spans) if spans else text for text, spans in zip(texts, found)], pa.string())

    return clean.asNondeterministic()(text)


def without_secrets(documents: DataFrame) -> DataFrame:
    """All documents, with their secrets masked and ``n_chars`` of changed texts counted again."""
    rows = in_small_batches(documents).select(F.struct("*").alias("document"), masked(F.col("text"), BASE_RULES + PROVIDER_RULES).alias("clean"))
    new = {"text": F.col("clean")}
    if "n_chars" in documents.columns:
        changed = ~F.col("clean").eqNullSafe(F.col("document.text"))
        new["n_chars"] = F.when(changed, F.char_length("clean").cast(documents.schema["n_chars"].dataType)).otherwise(F.col("document.n_chars"))
    return rows.select(*[new.get(c, F.col(f"document.`{c}`")).alias(c) for c in documents.columns])


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the three base kinds, a digest of their spans, and all spans."""
    rows = table(spark, folder, "documents").select("doc_id", secret_spans(F.col("text"), BASE_RULES + PROVIDER_RULES).alias("found"))
    base = [rule.kind for rule in BASE_RULES]
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(base))), 256)
    return rows.select("doc_id", *map(count, base), digest.alias("base_sha256"), joined(F.col("found")).alias("spans"))
