"""Personal data in texts, found from anchors.

An Aho-Corasick automaton goes over a text once and stops at anchors: at-signs,
digits, plus signs, address schemes and words that announce an identifier, in
capitals or not. A small parser for each kind then expands an anchor to the boundaries of the
address or number around it and validates it. Text without anchors costs
nothing more.

=========  ==================================================================
kind       what it is
=========  ==================================================================
email      an email address
ip         four dotted numbers of at most 255
card       16 to 19 digits, single spaces or hyphens between them, passing the
           Luhn test
phone      a plus sign and 8 to 15 digits
account    a value announced as IBAN, SSN or account number
login      user name and password within a URL
secret     a value announced as password, token or key, or a cloud access key
=========  ==================================================================
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lapse.llm.text_arrays import chunks, in_small_batches
from lapse.session import read_table

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "account", "login", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[\s:#=]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_SSN = re.compile(r"[\s:#=]{0,3}([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])")
_ACCOUNT = re.compile(r" (?i:number|no\.?)[\s:#=]{1,3}([0-9](?:-?[0-9]){6,17})(?![0-9-])")
_LOGIN = re.compile(r"([^\s/@:?#]++:[^\s/@]++)@")
# What follows the cue in names like secret_access_key, but not in secretary, secretly or tokenizer.
_REST_OF_NAME = re.compile(r"(?!(?i:ar[iy]|i[osvz]|ly))[A-Za-z0-9_-]*+")
_ANNOUNCES = re.compile(r"""["']?\s?[=:]\s?""")
_SECRET = re.compile(r""""([^"\s]{8,}+)"|'([^'\s]{8,}+)'|([^\s"',;]{8,}+)""")
_ACCESS_KEY = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}(?![0-9A-Za-z])")
_CUES = {  # in small letters
    "iban": ("iban",),
    "ssn": ("ssn",),
    "number": ("account",),
    "secret": ("password", "passwd", "passphrase", "token", "secret", "api_key", "api-key", "apikey", "access_key"),
    "key": ("akia", "asia"),
}


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor, kind in [("@", "at"), ("+", "plus"), ("://", "scheme"), *((d, "digit") for d in "0123456789")]:
        found.add_word(anchor, kind)
    for kind, words in _CUES.items():
        for word in words:
            found.add_word(word, kind)
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _iban_holds(value: str) -> bool:
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans as ``(kind, start, end)`` in characters, end exclusive, ordered by
    kind as in ``KINDS`` and then by start.

    Spans of one kind do not overlap; those of different kinds may.
    """
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    email_from = ip_from = card_from = phone_from = 0  # where each kind's next match may start
    name_to = -1  # end of the last name with a cue for a secret; one name announces one value
    bare_to = 0  # end of the last secret without quotes; a cue within it leads to the same end
    small = text.encode().lower().decode()  # A-Z only, so positions stay
    for last, anchor in _anchors().iter(small):
        at = last + 1
        if anchor == "digit":
            if last >= ip_from:
                if match := _IP.match(text, last):
                    ip_from = match.end()
                    if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in match[0].split("."))):
                        spans["ip"].append(match.span())
                else:
                    ip_from = _DIGITS.match(text, last).end()
            if last >= card_from:
                if match := _CARD.match(text, last):
                    card_from = match.end()
                    digits = match[0].replace(" ", "").replace("-", "")
                    if 16 <= len(digits) <= 19 and _luhn(digits):
                        spans["card"].append(match.span())
        elif anchor == "at":
            start = last
            while start > email_from and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (match := _DOMAIN.match(text, at)):
                email_from = match.end()
                spans["email"].append((start, email_from))
        elif anchor == "plus":
            if last >= phone_from and (match := _PHONE.match(text, last)):
                phone_from = match.end()
                if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
                    spans["phone"].append(match.span())
        elif anchor == "scheme":
            if match := _LOGIN.match(text, at):
                spans["login"].append(match.span(1))
        elif anchor == "key":
            if (last < 4 or not text[last - 4].isalnum()) and (match := _ACCESS_KEY.match(text, last - 3)):
                spans["secret"].append(match.span())
        elif anchor == "secret":
            if at <= name_to or not (match := _REST_OF_NAME.match(text, at)):
                continue
            name_to = match.end()
            if (match := _ANNOUNCES.match(text, name_to)) and match.end() >= bare_to and (match := _SECRET.match(text, match.end())):
                spans["secret"].append(match.span(match.lastindex))
                if match.lastindex == 3:
                    bare_to = match.end()
        else:
            parser = {"iban": _IBAN, "ssn": _SSN, "number": _ACCOUNT}[anchor]
            if (match := parser.match(text, at)) and (anchor != "iban" or _iban_holds(match[1])):
                spans["account"].append(match.span(1))
    for kind in KINDS[len(PATTERN_KINDS):]:
        spans[kind] = _apart(spans[kind])
    return [(kind, start, end) for kind in KINDS for start, end in spans[kind]]


def _apart(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join overlapping spans, in order of their start."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def mask_text(text: str) -> str:
    """The text with every span replaced by its kind in brackets, as ``[EMAIL]``;
    where spans overlap, one replacement covers them, named for the first."""
    spans = sorted((start, end, kind) for kind, start, end in find_spans(text))
    out, done = [], 0
    for k, (start, end, kind) in enumerate(spans):
        if start < done:
            done = max(done, end)
            continue
        out += [text[done:start], f"[{kind.upper()}]"]
        done = end
    return "".join([*out, text[done:]]) if spans else text


@F.arrow_udf(StringType())
def _mask(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([None if t is None else mask_text(t) for t in batch.to_pylist()], pa.string())


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text``; ``n_chars`` follows the new text.

    Null texts stay null and keep their ``n_chars``; rows are never dropped and
    all other columns stay as they are.
    """
    masked = in_small_batches(docs).withColumn("text", _mask("text"))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))


_REPORT = StructType(
    [StructField(f"n_{k}", LongType()) for k in PATTERN_KINDS]
    + [StructField("base_sha256", StringType()), StructField("spans", StringType())])


@F.arrow_udf(_REPORT)
def _report(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        counts: dict[str, list[int]] = {kind: [] for kind in PATTERN_KINDS}
        sums, listed = [], []
        for part in chunks(batch):
            for text in part.to_pylist():
                spans = find_spans(text)
                for kind in PATTERN_KINDS:
                    counts[kind].append(sum(s[0] == kind for s in spans))
                written = ["%s:%d:%d" % s for s in spans]
                pattern_spans = ",".join(written[: sum(s[0] in PATTERN_KINDS for s in spans)])
                sums.append(hashlib.sha256(pattern_spans.encode()).hexdigest())
                listed.append(",".join(written))
        columns = [pa.array(counts[k], pa.int64()) for k in PATTERN_KINDS]
        columns += [pa.array(sums, pa.string()), pa.array(listed, pa.string())]
        yield pa.StructArray.from_arrays(columns, _REPORT.names)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Personal data found in each document.

    Returns ``doc_id``, the number of spans of the four pattern kinds, a checksum
    of those spans, and all spans written as ``kind:start:end``, comma-joined.
    A null text counts as empty; repeated rows each give a row; other columns are
    ignored.
    """
    return in_small_batches(docs).select("doc_id", _report("text").alias("r")).select("doc_id", "r.*")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document; see ``personal_data_report``."""
    return personal_data_report(read_table(spark, root, "documents"))
