"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers, plain or disguised.

Plain identifiers are found in the text as it is. Disguised ones ("jo [at] mail
dot com", "plus four four ...", full-width or look-alike characters) are found
in a normalised copy of the text. The copy is made by a transducer that keeps,
for every character it writes, the source characters it stands for, so each
finding is reported as a span of the original text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds in report order; a span holds the kind's place in this tuple.
KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
Span = tuple[int, int, int]

EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Starting only where digits start, and never giving digits back, keeps long runs of digits cheap.
IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
NOT_DIGITS = re.compile("[^0-9]+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: Cyrillic and Greek letters that look like the Latin letter in the same place.
LOOK_ALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXo"))
DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
#: Common generic top-level domains and those of all countries.
TOP_DOMAINS = "|".join((
    "com org net edu gov mil int info biz name pro mobi aero coop museum jobs travel tel asia cat app dev cloud "
    "online site store shop blog tech xyz club email news media agency studio design digital network systems "
    "software website wiki "
    "ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bv bw by bz ca "
    "cc cd cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr "
    "ga gb gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm "
    "jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq "
    "mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa "
    "re ro rs ru rw sa sb sc sd se sg sh si sj sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn "
    "to tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw"
).split())
#: Country codes that, with a capital after a full stop, begin a sentence ("at home.It was").
SENTENCE_STARTS = "Am|As|At|Be|By|Do|In|Is|It|La|Me|My|No|So|To|Us"

_DIGIT_WORD = "|".join(DIGIT_WORDS)
_AT = r"[ ]?[\[({<][ ]?(?:at|@)[ ]?[\])}>][ ]?"
_DOT = r"[ ]?[\[({<][ ]?(?:dot|\.)[ ]?[\])}>][ ]?"
#: An address whose "at" and "dots" are plain words, from its "at" on; a known top-level domain keeps prose ("at the red dot") apart.
WORDED_DOMAIN = re.compile(
    rf"(?: at |{_AT}|@)[A-Za-z0-9-]+(?:(?:\.| dot |{_DOT})[A-Za-z0-9-]+)*(?: dot |{_DOT}|\.(?!(?-i:{SENTENCE_STARTS})\b))(?:{TOP_DOMAINS})(?![A-Za-z0-9])",
    re.IGNORECASE,
)
#: What stands before it, written backwards, so that long texts are read once.
WORDED_NAME_REVERSED = re.compile(r"[A-Za-z0-9_%+-]+(?:(?:\.| tod )[A-Za-z0-9_%+-]+)*", re.IGNORECASE)
WORDED_PART = re.compile(rf"(?P<at> at |{_AT})|(?P<dot> dot |{_DOT})", re.IGNORECASE)
BRACKETED = re.compile(rf"(?P<at>{_AT})|(?P<dot>{_DOT})", re.IGNORECASE)
REPEATS = {"double": 2, "triple": 3}
_SPELLED = rf"(?:(?:{'|'.join(REPEATS)})[ ])?(?:{_DIGIT_WORD})"
#: Four or more digits in a row of which some are spelled, with "dot", "dash" and a leading "plus" between them.
SPELLED_NUMBER = re.compile(
    rf"(?<![A-Za-z0-9])(?:plus[ ]?|\+)?(?:{_SPELLED}|[0-9]++)(?:(?:[ ,.-]{{1,2}}|[ ](?:dot|dash)[ ])(?:{_SPELLED}|[0-9]++)){{3,}}(?![A-Za-z0-9])",
    re.IGNORECASE,
)
SPELLED_PART = re.compile(rf"(?P<plus>plus[ ]?)|(?:(?P<repeat>{'|'.join(REPEATS)})[ ])?(?P<digit>{_DIGIT_WORD})|(?P<dot>[ ]dot[ ])|(?P<gap>[ ]dash[ ]|[ ,-]+)", re.IGNORECASE)
BRACKET_HINT = re.compile(r"[\[({<][ ]?(?:at|@|dot|\.)[ ]?[\])}>]", re.IGNORECASE)
#: In every spelled number, a digit word stands next to a digit or digit word, or "dot", "dash" or "plus" next to a figure.
SPELLED_HINT = re.compile(
    rf"(?:{_DIGIT_WORD})(?:[ ,.-]{{1,2}}|[ ](?:dot|dash)[ ])(?:{_SPELLED}|[0-9])"
    rf"|[0-9](?:(?:[ ,.-]{{1,2}}|[ ](?:dot|dash)[ ])(?:{_DIGIT_WORD})|[ ](?:dot|dash)[ ][0-9])|plus[ ]?[0-9]",
    re.IGNORECASE,
)
LETTER = re.compile("[A-Za-z]")
#: Characters that are not seen, put into an identifier to break it.
UNSEEN = frozenset("\u00ad\u200b\u200c\u200d\u2060\ufeff")
#: These, and everything past the Latin letters bar general punctuation such as dashes and quotes.
FOREIGN = re.compile("[\u00ad\u200b-\u200d\u2060Ͱ-῿⁰-\U0010ffff]")


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses are looked up from their @ sign, so that long words cost nothing."""
    end = 0
    for domain in EMAIL_DOMAIN.finditer(text):
        start = domain.start()
        while start > end and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < domain.start():
            end = domain.end()
            yield start, end, EMAIL


def find_plain(text: str) -> list[Span]:
    """Spans (start, end, kind) of identifiers written plainly, in code points, ordered by start and kind.

    Matches of a kind are leftmost and do not overlap; one that fails its
    kind's check is dropped and its characters are not searched again.
    """
    spans = list(_emails(text)) if "@" in text else []
    if DIGIT.search(text):
        for m in IP_PATTERN.finditer(text):
            if all(int(part.lstrip("0")[:4] or 0) <= 255 for part in m[0].split(".")):
                spans.append((*m.span(), IP))
        for m in CARD_PATTERN.finditer(text):
            if m.end() - m.start() >= 12:
                digits = NOT_DIGITS.sub("", m[0])
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append((*m.span(), CARD))
        if "+" in text:
            for m in PHONE_PATTERN.finditer(text):
                if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
                    spans.append((*m.span(), PHONE))
    return sorted(spans, key=lambda s: (s[0], s[2], s[1]))


class Transduced:
    """A rewritten text in which every character knows the source characters it stands for."""

    def __init__(self, text: str):
        self.text = text
        self.starts: list[int] | range = range(len(text))
        self.ends: list[int] | range = range(1, len(text) + 1)

    def rewrite(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace spans of the present text; ``edits`` are ordered and do not overlap."""
        if not edits:
            return
        out, starts, ends, at = [], [], [], 0
        for start, end, new in edits:
            out += self.text[at:start], new
            starts += self.starts[at:start]
            ends += self.ends[at:start]
            starts += [self.starts[start]] * len(new)
            ends += [self.ends[end - 1]] * len(new)
            at = end
        self.text = "".join(out) + self.text[at:]
        self.starts = starts + list(self.starts[at:])
        self.ends = ends + list(self.ends[at:])

    def source(self, start: int, end: int) -> tuple[int, int]:
        return self.starts[start], self.ends[end - 1]


def _plain_character(char: str) -> str:
    """The ASCII character that a look-alike, full-width or foreign digit stands for, nothing for an unseen one, else itself."""
    if char in LOOK_ALIKES:
        return LOOK_ALIKES[char]
    if char in UNSEEN:
        return ""
    value = unicodedata.decimal(char, None)
    if value is not None:
        return str(value)
    folded = unicodedata.normalize("NFKC", char)
    return folded if len(folded) == 1 and folded.isascii() else char


def worded_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Addresses written in words: each is looked up from its "at", backwards for the name."""
    backwards, end = text[::-1], 0
    for domain in WORDED_DOMAIN.finditer(text):
        name = WORDED_NAME_REVERSED.match(backwards, len(text) - domain.start(), len(text) - end)
        if name:
            end = domain.end()
            yield len(text) - name.end(), end


def normalise(text: str) -> Transduced | None:
    """The text with disguises undone, or null if it holds nothing that looks like one."""
    made = Transduced(text)
    if not text.isascii() and FOREIGN.search(text):
        made.rewrite([(m.start(), m.end(), new) for m in FOREIGN.finditer(text) if (new := _plain_character(m[0])) != m[0]])
    lower = made.text.lower()
    if BRACKET_HINT.search(made.text):
        made.rewrite([(*m.span(), "@" if m["at"] else ".") for m in BRACKETED.finditer(made.text)])
    if " dot " in lower or (" at " in lower and re.search(rf"\.(?:{TOP_DOMAINS})(?![a-z0-9])", lower)):
        edits = []
        for span in worded_addresses(made.text):
            edits += [(*p.span(), "@" if p["at"] else ".") for p in WORDED_PART.finditer(made.text, *span)]
        made.rewrite(edits)
    if SPELLED_HINT.search(made.text):
        edits = []
        for m in SPELLED_NUMBER.finditer(made.text):
            if not LETTER.search(m[0]):  # figures alone are no disguise
                continue
            for p in SPELLED_PART.finditer(made.text, *m.span()):
                digits = p["digit"] and DIGIT_WORDS[p["digit"].lower()] * REPEATS.get((p["repeat"] or "").lower(), 1)
                new = "+" if p["plus"] else "." if p["dot"] else digits or "-"
                edits.append((*p.span(), new))
        made.rewrite(edits)
    return None if made.text is text else made


def find_disguised(text: str, plain: list[Span]) -> list[Span]:
    """Spans of disguised identifiers that overlap no plain one."""
    made = normalise(text)
    if made is None:
        return []
    known = bytearray(len(text))
    for start, end, _ in plain:
        known[start:end] = b"\1" * (end - start)
    found = []
    for start, end, kind in find_plain(made.text):
        start, end = made.source(start, end)
        if 1 not in known[start:end]:
            found.append((start, end, kind))
    return found


def find_all(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and plain and disguised spans together."""
    plain = find_plain(text)
    disguised = find_disguised(text, plain)
    return plain, sorted({*plain, *disguised}, key=lambda s: (s[0], s[2], s[1])) if disguised else plain


def redact(text: str) -> str:
    """The text with a marker such as ``[EMAIL]`` in place of each identifier; overlapping spans share one marker."""
    out, at = [], 0
    for start, end, kind in find_all(text)[1]:
        if start >= at:
            out += text[at:start], f"[{KINDS[kind].upper()}]"
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


_SPANS = T.ArrayType(T.StructType([T.StructField(name, T.IntegerType()) for name in ("start", "end", "kind")]))


@F.pandas_udf(T.StructType([T.StructField("plain", _SPANS), T.StructField("found", _SPANS)]))
def _find(texts: pd.Series) -> pd.DataFrame:
    rows = [find_all(t) if t else ([], []) for t in texts]
    as_structs = lambda spans: [{"start": s, "end": e, "kind": k} for s, e, k in spans]
    return pd.DataFrame({"plain": [as_structs(p) for p, _ in rows], "found": [as_structs(f) for _, f in rows]})


@F.pandas_udf(T.StringType())
def redacted(texts: pd.Series) -> pd.Series:
    """Texts with personal data replaced by markers; null stays null."""
    return texts.map(redact, na_action="ignore")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``plain`` spans, and ``found``, the plain and disguised spans.

    A span has a start, an exclusive end (both in code points of the original
    text) and a kind, its place in ``KINDS``. A null or empty text has no
    spans. Repeated rows give repeated rows; other columns are left out.
    """
    return docs.select(F.col(id_column), _find(F.col(text_column)).alias("_f")).select(id_column, "_f.*")


def describe_spans(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
    return F.array_join(F.transform(F.col(spans), one), ",")


def count_kind(spans: str, kind: int) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(F.col(spans), lambda s: s["kind"] == kind)).cast("long")
