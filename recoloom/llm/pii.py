"""Detect and mask personally identifiable information (PII) using anchor-based matching.

A single Aho-Corasick pass finds all anchors in a text: at-signs, digits, URI schemes and keywords
such as "IBAN". Type-specific parsers run only at those anchors, searching left and right for the
match boundaries and then validating the matched value.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from recoloom.llm.batches import map_text_batches
from recoloom.operators.arrays import ship_module_with_tasks

ship_module_with_tasks(__name__)

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
# Matches the separator between a keyword and its value, as in "Account no.: ".
KEYWORD_SUFFIX_PATTERN = r"(?i:[ .]{0,2}(?:number|no|nr)\b)?[ .:#=]{1,4}"
STREET_TYPES = ("Street", "Avenue", "Road", "Boulevard", "Lane", "Drive")
STREET_SUFFIXES = ("straße", "strasse", "gasse", "platz", "allee")


class PiiParser(NamedTuple):
    """Rules for matching one type of PII around its anchors.

    The parser scans left from an anchor over the characters in ``before`` and matches the ``form`` regex
    there. If ``reach`` is set, the match may instead start up to that many characters before the anchor. The
    span is the ``value`` capture group, or the full match without one, and must pass the ``valid`` check.
    """

    kind: str
    anchors: Sequence[str]
    form: re.Pattern
    valid: Callable[[str], bool] = bool
    before: str = ""
    reach: int = 0

    def expand(self, text: str, anchor: int, min_start: int) -> re.Match | None:
        """Return the match around ``anchor`` that starts at or after ``min_start``, if any."""
        if self.reach:
            nearby_matches = self.form.finditer(
                text, max(min_start, anchor - self.reach), anchor + self.reach
            )
            return next(
                (
                    match
                    for match in nearby_matches
                    if match.start() <= anchor < match.end()
                ),
                None,
            )
        start = anchor
        while start > min_start and text[start - 1] in self.before:
            start -= 1
        return self.form.match(text, start)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _keyword_parser(
    kind: str,
    keywords: Sequence[str],
    value: str,
    validator: Callable[[str], bool] = bool,
) -> PiiParser:
    anchors = sorted(
        {
            variant
            for keyword in keywords
            for variant in (
                keyword,
                keyword.capitalize(),
                keyword.title(),
                keyword.upper(),
            )
        }
    )
    return PiiParser(
        kind,
        anchors,
        re.compile(
            rf"\b(?i:{'|'.join(keywords)}){KEYWORD_SUFFIX_PATTERN}(?P<value>{value})\b"
        ),
        validator,
    )


# PII types that can be identified by format alone.
FORMAT_PARSERS = (
    PiiParser(
        "email",
        ["@"],
        re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"),
        before=EMAIL_LOCAL_CHARS,
    ),
    PiiParser(
        "ip",
        [f".{n}" for n in string.digits],
        re.compile(r"[0-9]+(?:\.[0-9]+){3}"),
        _is_ipv4,
        string.digits,
    ),
    PiiParser("card", string.digits, re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    PiiParser(
        "phone",
        [f"+{n}" for n in string.digits],
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
    ),
)
# PII types that require a URI scheme, a keyword or other context.
KEYWORD_PARSERS = (
    PiiParser(
        "spelled_email",
        ["[at]", "(at)"],
        re.compile(
            r"[\w.%+-]+ ?[\[(]at[\])] ?[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]+)+"
        ),
        reach=100,
    ),
    PiiParser(
        "handle", ["@"], re.compile(r"(?<![^\s(])@[A-Za-z]\w{2,29}\b(?![@(/]|\.\w)")
    ),
    PiiParser("url_login", ["://"], re.compile(r"://(?P<value>[^\s/@?#]{1,200})@\w")),
    PiiParser(
        "ipv6",
        [f":{n}" for n in string.hexdigits],
        re.compile(r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
        _is_ipv6,
        reach=45,
    ),
    PiiParser(
        "street_address",
        [f" {street}" for street in STREET_TYPES]
        + [f"{suffix} " for suffix in STREET_SUFFIXES],
        re.compile(
            rf"(?<![\w.-])[0-9]{{1,5}} (?:[A-Z][a-z]+ ){{1,3}}(?:{'|'.join(STREET_TYPES)})\b"
            rf"|\b[A-ZÄÖÜ][\w-]+(?:{'|'.join(STREET_SUFFIXES)}) [0-9]{{1,3}}[a-z]?\b(?!\.[0-9])"
        ),
        reach=60,
    ),
    _keyword_parser(
        "local_phone",
        ["tel", "telephone", "phone", "fax"],
        r"\(?[0-9][ ()./0-9-]{5,22}[0-9]",
        _is_phone,
    ),
    _keyword_parser(
        "iban",
        ["iban"],
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
        _is_iban,
    ),
    _keyword_parser(
        "ssn",
        ["ssn", "social security"],
        r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    ),
    _keyword_parser("account", ["account", "acct"], r"[0-9](?:-?[0-9]){5,16}"),
)
PARSERS = FORMAT_PARSERS + KEYWORD_PARSERS


class PiiScanner:
    """Scans text for PII using a single Aho-Corasick automaton built from all parsers' anchors."""

    def __init__(self, parsers: Sequence[PiiParser] = PARSERS):
        self.parsers = parsers
        parser_ids_by_anchor = defaultdict(list)
        for parser_id, parser in enumerate(parsers):
            for anchor in parser.anchors:
                parser_ids_by_anchor[anchor].append(parser_id)
        self.automaton = ahocorasick.Automaton()
        for anchor, parser_ids in parser_ids_by_anchor.items():
            self.automaton.add_word(anchor, (len(anchor), parser_ids))
        self.automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for each match, ordered by parser and then by position."""
        matches, min_starts = [], [0] * len(self.parsers)
        for last_idx, (length, parser_ids) in self.automaton.iter(text):
            anchor = last_idx + 1 - length
            for parser_id in parser_ids:
                parser = self.parsers[parser_id]
                if anchor >= min_starts[parser_id] and (
                    match := parser.expand(text, anchor, min_starts[parser_id])
                ):
                    min_starts[parser_id] = match.end()
                    group = match.lastgroup or 0
                    if parser.valid(match[group]):
                        matches.append((parser_id, *match.span(group)))
        return [
            (self.parsers[parser_id].kind, start, end)
            for parser_id, start, end in sorted(matches)
        ]

    def masked(self, text: str) -> str:
        """Replace each span with a ``[KIND]`` placeholder. Overlapping spans are merged under the first one's placeholder."""
        parts, cursor = [], 0
        for kind, start, end in sorted(self.spans(text), key=lambda span: span[1]):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def _scan_batch(
    scan: Callable[[str], object], return_type: pa.DataType, texts: pa.Array
) -> pa.Array:
    return pa.array([scan(text) for text in texts.to_pylist()], return_type)


def find_personal_data(
    docs: DataFrame, text: str = "text", parsers: Sequence[PiiParser] = PARSERS
) -> DataFrame:
    """Add a ``personal_data`` column of spans with ``kind``, ``start`` and exclusive ``end``, in code points.

    Spans of the same kind are leftmost, non-overlapping matches, but different kinds may overlap. Substrings
    of a match that fails validation are not retried. Null and empty texts have no spans. Rows are scanned
    independently, without truncation or a shuffle, so IDs and duplicate rows do not affect the result.
    Existing columns are preserved unless an output column has the same name. Empty input returns no rows.
    """
    return docs.withColumn(
        "personal_data",
        map_text_batches(
            partial(_scan_batch, PiiScanner(parsers).spans, ARROW_SPANS_TYPE),
            SPANS_SCHEMA,
            text,
        ),
    )


def mask_personal_data(
    docs: DataFrame, text: str = "text", parsers: Sequence[PiiParser] = PARSERS
) -> DataFrame:
    """Replace the PII detected by :func:`find_personal_data` with placeholders such as ``[EMAIL]``. Nulls are preserved."""
    masked = map_text_batches(
        partial(_scan_batch, PiiScanner(parsers).masked, pa.string()), "string", text
    )
    return docs.withColumn(text, when(col(text).isNotNull(), masked))
