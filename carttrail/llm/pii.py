"""Personal data in texts, also where it is disguised.

Identifiers (email and IP addresses, payment cards, phone numbers) are first
looked for in the text as it is.  Texts that may hold disguises then pass
through transducers: look-alike letters and digits become ASCII, invisible
characters go, "at" and "dot" in brackets or between words become ``@`` and
``.``, and spelled-out digits become digits.  Every normalised character knows
the source characters it stands for, so what is found in the normalised text is
reported as a span of the source.  A plain "at" before a domain counts unless
the words around it are those of ordinary prose ("look at the dot here").

Defined cases: null and empty texts have no spans; overlapping finds of
different kinds are all reported; a disguised find that overlaps a plain one of
its kind is not reported again; columns other than the text are untouched.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carttrail.llm.inputs import read_corpus_table, whole_text

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
          "six": "6", "seven": "7", "eight": "8", "nine": "9", "plus": "+"}
# Cyrillic and Greek letters that look like Latin ones
LOOKALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXo", strict=True))
FOLD = str.maketrans(LOOKALIKES | {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
                     | {chr(zero + d): str(d) for zero in (0x660, 0x6F0, 0x966) for d in range(10)})
INVISIBLE = "­​‌‍⁠﻿"
UNUSUAL = re.compile("[" + "".join(map(chr, FOLD)).replace("\\", "") + INVISIBLE
                     + "ſıİ]")  # the last three equal s and i when case is ignored
SPELLED = "(?:" + "|".join(w for w in DIGITS if w != "plus") + ")"
WORD = f"(?:{SPELLED}|[0-9])"
DOT = r"(?:\x20dot\x20|\x20?[\[({<]\x20?(?:dot|\.)\x20?[\])}>]\x20?)"
LABEL = "[A-Za-z0-9-]{1,63}"
ENDING = r"(?:com|org|net|edu|gov|info|[A-Za-z]{2})(?![A-Za-z0-9])"
# any other domain: not a web address, the start of an open email address or a sentence that begins without a space
LOOSE_ENDING = r"(?-i:[a-z]{2,24}|[A-Z]{2,24})(?![A-Za-z0-9@/_%+])"
ARTICLES = r"(?:the|an?|this|that|these|those|each|every|any|some|one|my|your|his|her|its|our|their|www)\b"
OCTET = rf"(?:[0-9]{{1,3}}|{SPELLED}(?:[\x20-]{SPELLED}){{0,2}})"
DISGUISE = re.compile(
    rf"(?P<ip>(?<![A-Za-z0-9.]){OCTET}(?:(?:{DOT}|\.){OCTET}){{3}}(?![A-Za-z0-9]))"
    rf"|(?P<digits>(?<![A-Za-z0-9])(?:plus[\x20-]|\+\x20?)?{WORD}(?:[\x20-]{WORD}){{6,}}(?![A-Za-z0-9]))"
    r"|(?P<at>\x20{0,2}[\[({<]\x20?(?:at|@)\x20?[\])}>]\x20{0,2}"
    rf"|(?<=[A-Za-z0-9])\x20at\x20(?={LABEL}(?:{DOT}{LABEL}){{0,4}}{DOT}{ENDING}))"
    rf"|(?P<loose>(?<=[A-Za-z0-9])\x20at\x20(?!{ARTICLES})(?={LABEL}(?:(?:{DOT}|\.){LABEL}){{0,4}}(?:{DOT}|\.){LOOSE_ENDING}))"
    r"|(?P<dot>\x20{0,2}[\[({<]\x20?(?:dot|\.)\x20?[\])}>]\x20{0,2}|(?<=[A-Za-z0-9])\x20dot\x20(?=[A-Za-z0-9]))"
    rf"|(?P<gone>[{INVISIBLE}]+)", re.IGNORECASE)
TOKEN = re.compile(DOT + "|" + "|".join(DIGITS) + r"|[0-9+.]", re.IGNORECASE)
# words that stand before "at" in ordinary prose, and so are not taken for the name in an address
PROSE = frozenset("""
    a about act aim aimed all am and angry are arrive arrived arrives available away back bad based be been being best better
    bought but buy call called check click date day days down event expert find first for found free from good great had
    happened has have held her here hers him his home i if in is it items join joined just last later laugh learn least less
    live lived lives located look looked looking looks made me meet meeting met more most music not now of off on one
    online only open or order out over page people pm point pointed posted price prices published read register running said
    sat see seen shout sign site sit sold someone something start started starting starts stay stayed still
    stood stop story studied study surprised taught that the them then there these things this those time times to today
    together tomorrow up us used video visit was watch we website week well went were what when where which while who work
    worked working works write year years yesterday you yours""".split())
# what every text with a disguise holds, in lower case
HINTS = [re.compile(hint) for hint in (
    r"[\[({<]\x20?(?:at|dot|@|\.)\x20?[\])}>]", r"\x20dot\x20", rf"\x20at\x20[a-z0-9-]{{1,63}}(?:{DOT}|\.)",
    rf"(?:[\x20-]{WORD}){{6}}", rf"\.{SPELLED}(?![a-z])|(?<![a-z]){SPELLED}\.[0-9]")]


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The identifiers written openly, leftmost first and without overlaps within each kind."""
    found, free = [], 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            start = m.start()
            while start > free and text[start - 1] in LOCAL:
                start -= 1
            if start < m.start():
                found.append(("email", start, m.end()))
                free = m.end()
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                found.append(("phone", *m.span()))
    return found


class Normalised:
    """A normalised text and the way back to its source."""

    def __init__(self, text: str):
        folded = text if text.isascii() or not UNUSUAL.search(text) else text.translate(FOLD)
        self.changed = folded is not text
        self.parts, self.places, self.sources, self.length = [], [], [], 0
        at = 0
        for m in DISGUISE.finditer(folded):
            if m["loose"] and re.split("[^a-z]", folded[max(m.start() - 64, 0):m.start()].lower())[-1] in PROSE:
                continue
            self._add(folded[at:m.start()], at, None)
            if m["digits"] or m["ip"]:
                for token in TOKEN.finditer(folded, m.start(), m.end()):
                    digit = DIGITS.get(token[0].lower(), token[0])
                    self._add(digit if len(digit) == 1 else ".", token.start(), token.end())
            elif not m["gone"]:
                self._add("." if m["dot"] else "@", m.start(), m.end())
            at = m.end()
        self.changed |= at > 0
        self._add(folded[at:], at, None)
        self.text = "".join(self.parts)

    def _add(self, part: str, start: int, end: int | None) -> None:
        if part:
            self.parts.append(part)
            self.places.append(self.length)
            self.sources.append((start, end))
            self.length += len(part)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source span behind the normalised characters from ``start`` up to ``end``."""
        i, j = bisect_right(self.places, start) - 1, bisect_right(self.places, end - 1) - 1
        first, last = self.sources[i], self.sources[j]
        return (first[0] + (start - self.places[i] if first[1] is None else 0),
                last[0] + end - self.places[j] if last[1] is None else last[1])


def _may_hide(text: str) -> bool:
    """Cheap test that lets every text with a disguise pass."""
    if not text.isascii() and UNUSUAL.search(text):
        return True
    low = text.lower()
    return any(hint.search(low) for hint in HINTS)


def all_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """All identifiers as (kind, start, end, openly written), by start and kind; ends are exclusive."""
    plain = plain_spans(text)
    found = [(*span, True) for span in plain]
    if _may_hide(text):
        normal = Normalised(text)
        if normal.changed:
            taken: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
            for kind, start, end in plain:
                taken[kind].append((start, end))
            for kind, start, end in plain_spans(normal.text):
                start, end = normal.source(start, end)
                i = bisect_right(taken[kind], (start, end))
                if not any(a < end and start < b for a, b in taken[kind][max(i - 1, 0):i + 1]):
                    found.append((kind, start, end, False))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType()), T.StructField("plain", T.BooleanType())]))


@F.arrow_udf(SPANS)
def identifier_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Spans of personal data in code points of the source text."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))
    for texts in batches:
        yield pa.array([[dict(zip(("kind", "start", "end", "plain"), span, strict=True))
                         for span in all_spans(text.as_py() or "")] for text in texts], kind)


def mask(text: str) -> str:
    """The text with every identifier replaced by its kind in brackets; overlapping finds become one."""
    out, at = [], 0
    for kind, start, end, _ in all_spans(text):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


@F.arrow_udf(T.StringType())
def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([None if text.as_py() is None else mask(text.as_py()) for text in texts], pa.string())


def find_identifiers(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``found``, its spans."""
    return docs.select("doc_id", identifier_spans(whole_text()).alias("found"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every text of ``documents``: counts and a digest of open finds, and all spans."""
    found = find_identifiers(read_corpus_table(spark, data_dir, "documents"))
    plain = F.filter("found", lambda s: s["plain"])
    kinds = F.transform("plain", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda found: found == F.lit(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return (found.withColumn("plain", plain)
            .select("doc_id", *counts, F.sha2(_joined(F.col("plain")), 256).alias("base_sha256"),
                    _joined(F.col("found")).alias("spans")))
