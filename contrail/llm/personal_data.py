"""Find and mask personal data: e-mail and IP addresses, card and phone numbers, disguised ones too."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.arrow_text import with_columns_of
from contrail.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")

#: A kind with a character range, end exclusive.
Span = tuple[str, int, int]

# Each pattern can start only where its first run of characters does, which keeps the search linear.
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        else:
            end = max(end, at + 1)
        at = text.find("@", end)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly: leftmost matches per kind, without overlaps, in order of start and kind.

    An IP address has four parts of at most 255; a card number 14 to 19 digits that
    pass the Luhn check; a phone number starts with + and has 10 to 15 digits.  A match
    that fails its test is dropped whole.
    """
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m.groups()):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() <= 37 and 14 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


class Rewritten(NamedTuple):
    """A text after replacements, which still knows where its characters come from."""

    text: str
    out_starts: list[int]  # of the replacements, here
    out_ends: list[int]
    starts: list[int]  # and in the text before
    ends: list[int]

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The range of the text before that a range of this text stands for."""

        def origin(at: int, inside: list[int], shift: int) -> int:
            i = bisect_right(self.out_starts, at) - 1
            if i < 0:
                return at + shift
            return inside[i] if at < self.out_ends[i] else self.ends[i] + at - self.out_ends[i] + shift

        return origin(start, self.starts, 0), origin(end - 1, self.ends, 1)


def rewrite(text: str, pattern: re.Pattern[str], replace: Callable[[re.Match[str]], str]) -> Rewritten:
    """Replace every match of a pattern, keeping track of offsets."""
    pieces, marks, done, length = [], [], 0, 0
    for m in pattern.finditer(text):
        new = replace(m)
        pieces += [text[done : m.start()], new]
        length += m.start() - done
        marks.append((length, length + len(new), m.start(), m.end()))
        done, length = m.end(), length + len(new)
    return Rewritten("".join([*pieces, text[done:]]), *(list(x) for x in zip(*marks, strict=True)) if marks else ([],) * 4)


#: Cyrillic and Greek letters that look like Latin ones, each above or before its double.
_LOOK_ALIKES = dict(
    zip(
        "АВЕКМНОРСТУХІЈЅаеорсухіјѕԁԛԝ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧανορυ",
        "ABEKMHOPCTYXIJSaeopcyxijsdqw" "ABEZHIKMNOPTYXavopu",
        strict=True,
    )
)
#: Invisible characters that break up a word, and the many dashes, dots, spaces and at signs.
_LOOK_ALIKES |= dict.fromkeys("\u00ad\u200b\u200c\u200d\u2060\ufeff", "")
_LOOK_ALIKES |= dict.fromkeys("\u2010\u2011\u2012\u2013\u2014\u2212", "-")
_LOOK_ALIKES |= dict.fromkeys("\u2024\u3002\u00b7", ".")
_LOOK_ALIKES |= dict.fromkeys("\u00a0\u2009\u202f", " ") | {"\ufe6b": "@"}


def _letter(m: re.Match[str]) -> str:
    c = m[0]
    if c in _LOOK_ALIKES:
        return _LOOK_ALIKES[c]
    digit = unicodedata.digit(c, None)
    return str(digit) if digit is not None else unicodedata.normalize("NFKC", c)


# Look-alikes, full-width forms, mathematical letters and digits, and Arabic, Persian and Hindi digits.
_LETTERS = re.compile(
    f"[{re.escape(''.join(_LOOK_ALIKES))}\uff01-\uff5e\U0001d400-\U0001d7ff\u0660-\u0669\u06f0-\u06f9\u0966-\u096f]"
)

#: Names of the digits in English, French, German and Spanish.
DIGIT_NAMES = {
    name: str(digit)
    for names in (
        "zero one two three four five six seven eight nine",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, name in enumerate(names.split())
}
_NAME = rf"(?:{'|'.join(sorted(DIGIT_NAMES, key=len, reverse=True))})"
_DOT_NAME = r"(?:dot|point|punkt|punto)"
# Three or more spelled digits in a row; a dot may be spelled between them.
_SPELLED = re.compile(
    rf"\b(?:(?:plus)[ -]+)?{_NAME}(?:(?:[ ,-]+{_DOT_NAME})?[ ,-]+{_NAME}){{2,}}\b", re.IGNORECASE
)
_SPELLED_PART = re.compile(r"[^ ,-]+")
# Four numbers, in digits or spelled, with a spelled dot between some of them.
_NUMBER = rf"(?:[0-9]{{1,3}}|{_NAME}(?:[ ,-]+{_NAME}){{0,2}})"
_DOTTED = re.compile(rf"\b{_NUMBER}(?:(?:\.|[ ,-]+{_DOT_NAME}[ ,-]+){_NUMBER}){{3}}\b", re.IGNORECASE)
# A letter O, I or l inside a number.
_DIGIT_LETTERS = re.compile(r"(?<=[0-9])[OoIl]+(?=[0-9])")


def _spelled(m: re.Match[str]) -> str:
    names = (part.lower() for part in _SPELLED_PART.findall(m[0]))
    return "".join("+" if x == "plus" else DIGIT_NAMES.get(x, ".") for x in names)


def _dotted(m: re.Match[str]) -> str:
    parts = re.split(rf"\.|[ ,-]+{_DOT_NAME}[ ,-]+", m[0], flags=re.IGNORECASE)
    return ".".join("".join(DIGIT_NAMES.get(x.lower(), x) for x in _SPELLED_PART.findall(part)) for part in parts)


#: Last labels of domains for which bare words "at" and "dot" are read as an address: common generic
#: ones and those of countries.
_TOP_LABELS = "|".join(
    """
    com org net edu gov mil int info biz mobi coop aero asia arpa xyz app dev ngo ong cat eus gal
    berlin hamburg koeln wien nyc
    ac ae af ag ai al ao aq ar at au aw ax az ba bb bd bf bg bh bi bj bm bn bo br bs bt bw bz
    ca cc cd cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm dz ec ee eg er es eu
    fi fj fk fm fo fr ga gb gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu
    ie il io iq ir je jm jo jp ke kg kh ki km kn kp kr kw ky kz lb lc li lk lr ls lt lu lv ly
    mc md mg mh mk ml mm mn mo mp mq mr ms mt mv mw mx mz nc nf ng ni nl np nr nu nz om
    pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sb sc sd sg sh sk sl sm sn sr ss st
    su sv sx sy sz tc td tf tg th tj tk tl tm tn tr tt tv tw tz ua ug uk uy uz va vc ve vg vi vn vu
    wf ws ye yt za zm zw
    """.split()
)
#: Last labels that are everyday words too; they count only where the phrase ends with them.
_WORD_LABELS = "|".join(
    """
    ad am as be by do et id im in is it la ma me mu my na ne no sa se si so to us
    agency bank blog cloud club digital email group jobs life live london museum name news online page
    paris pro shop site software space store tech tel today top travel website wiki work world
    """.split()
)
_AT = r"\s*(?:[\[({<]\s*(?:at|@|arroba|arobase)\s*[\])}>])\s*"
_DOT = r"\s*(?:[\[({<]\s*(?:dot|\.|punkt|punto|point)\s*[\])}>])\s*"
_BRACKETED = re.compile(rf"(?<=[\w%+-]){_AT}(?=\w)|(?<=[\w%+-]){_DOT}(?=\w)", re.IGNORECASE)
_LAST_LABEL = (
    rf"(?: {_DOT_NAME} (?:{_TOP_LABELS})\b"
    rf"| (?:dot|punkt|punto) (?:{_WORD_LABELS})(?=[\"')\]}}>]*(?:[.,;:!?\n]|\s*\Z)))"
)
_WORDED = re.compile(
    rf"\b[\w.%+-]{{1,64}}(?: {_DOT_NAME} [\w%+-]{{1,64}}){{0,3}}(?: (?:at|arroba|arobase) |@)"
    # "At this point it ..." is no address.
    rf"(?!(?:a|any|each|every|no|one|some|that|the|this|what|which) point (?:at|it|us)\b)[\w-]{{1,64}}"
    rf"(?:(?: {_DOT_NAME} |\.)[\w-]{{1,64}}){{0,3}}{_LAST_LABEL}",
    re.IGNORECASE,
)
_WORD_SIGNS = re.compile(rf" ({_DOT_NAME}|at|arroba|arobase) ", re.IGNORECASE)


def _signs(m: re.Match[str]) -> str:
    return "." if re.search(rf"{_DOT_NAME}|\.", m[0], re.IGNORECASE) else "@"


def _worded(m: re.Match[str]) -> str:
    return _WORD_SIGNS.sub(lambda w: "@" if w[1].lower() in ("at", "arroba", "arobase") else ".", m[0])


# Applied one after another; the second item is a cheap sign that the first can match at all.
_STEPS: tuple[tuple[re.Pattern[str], re.Pattern[str] | None, Callable[[re.Match[str]], str]], ...] = (
    (_LETTERS, None, _letter),
    (_SPELLED, re.compile(rf"\b{_NAME}(?:[ ,-]+{_DOT_NAME})?[ ,-]+{_NAME}\b", re.IGNORECASE), _spelled),
    (_DOTTED, re.compile(rf"[ ,-]{_DOT_NAME}[ ,-]+(?:[0-9]|{_NAME}\b)", re.IGNORECASE), _dotted),
    (_DIGIT_LETTERS, None, lambda m: "".join("0" if c in "Oo" else "1" for c in m[0])),
    (_BRACKETED, re.compile(r"[\[({<]\s*(?:at|@|arroba|arobase|dot|\.|punkt|punto|point)\s*[\])}>]", re.IGNORECASE), _signs),
    (_WORDED, re.compile(_LAST_LABEL, re.IGNORECASE), _worded),
)


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain identifiers of a text, and all of them with disguised ones added.

    The text runs through a chain of offset-preserving replacements (look-alike
    characters, spelled digits and dots, letters inside numbers, spelled or bracketed "at" and
    "dot"); what the plain patterns find in the outcome is mapped back to the
    source.  A find that lies within a plain one of its kind adds nothing.
    """
    plain = plain_spans(text)
    chain, current = [], text
    for pattern, sign, replace in _STEPS:
        if (sign or pattern).search(current) and (step := rewrite(current, pattern, replace)).starts:
            chain.append(step)
            current = step.text
    if not chain:
        return plain, plain
    found = set(plain)
    for kind, start, end in plain_spans(current):
        for step in reversed(chain):
            start, end = step.source(start, end)
        if not any(k == kind and a <= start and end <= b for k, a, b in plain):
            found.add((kind, start, end))
    return plain, sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def mask(text: str, spans: list[Span]) -> str:
    """Replace spans by their kind in brackets; overlapping ones become one mask, named for the first."""
    pieces, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            pieces += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*pieces, text[done:]])


_SPAN = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
)
FOUND = T.StructType(
    [
        T.StructField("plain_spans", T.ArrayType(_SPAN)),
        T.StructField("spans", T.ArrayType(_SPAN)),
        T.StructField("masked_text", T.StringType()),
    ]
)
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Find personal data in whole texts.

    Replaces the text column by ``plain_spans``, ``spans`` (those and disguised ones;
    kind, start and end in characters, end exclusive) and ``masked_text``.  Other
    columns pass through; one named like an added column is replaced.  A null text has
    no spans and stays null.
    """

    def search(texts: pa.Array) -> list[pa.Array]:
        plain, spans, masked = [], [], []
        for text in texts.to_pylist():
            own, every = find_spans(text or "")
            for out, found in ((plain, own), (spans, every)):
                out.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
            masked.append(mask(text, every) if every else text)
        return [pa.array(plain, _ARROW_SPANS), pa.array(spans, _ARROW_SPANS), pa.array(masked, pa.string())]

    return with_columns_of(docs, text_col, FOUND, search)


def _listed(spans: str) -> F.Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _count(kind: str) -> F.Column:
    return F.size(F.filter("plain_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: plainly written identifiers by kind, and the places of all identifiers found."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *map(_count, KINDS),
        F.sha2(_listed("plain_spans"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"),
    )
