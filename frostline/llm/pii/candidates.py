"""Regex patterns that generate candidate PII spans, and the features used to score them.

All quantifiers are possessive, bounded or make a single pass over a run of characters, and all
matches start at a run boundary. Scanning therefore takes linear time and cannot overflow the
stack, even on a megabyte of digits.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    flatten,
    forall,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from frostline.functions.columns import let
from frostline.llm.expressions import find_all_matches, exclusive_scan

PII_TYPES = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
CONTEXT_CHARS = 32


class CandidatePattern(NamedTuple):
    """A regex for one PII type. `needs` is a cheaper prefilter that the text must match first."""

    kind: str
    needs: str
    pattern: str
    strict: bool = False


_DIGIT, _AT = "[0-9]", r"@|[\[( ](?:at|AT)[\]) ]"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

# Standard formats. A match that passes `is_valid` is treated as PII regardless of the model score.
STRICT_PATTERNS = (
    CandidatePattern(
        "email",
        _AT,
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        strict=True,
    ),
    CandidatePattern(
        "ip", _DIGIT, r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", strict=True
    ),
    CandidatePattern("card", _DIGIT, r"[0-9](?:[ -]?[0-9])++", strict=True),
    CandidatePattern("phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", strict=True),
)

# Loose formats, which overlap each other and also match dates, amounts, versions and checksums.
LOOSE_PATTERNS = (
    CandidatePattern(
        "email",
        _AT,
        rf"(?i)(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}{{1,64}}+(?: ?@ ?| ?[\[(]at[\])] ?| at )[a-z0-9-]{{1,63}}+"
        r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[a-z0-9-]{1,63}+){1,6}",
    ),
    CandidatePattern(
        "ip", ":", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    CandidatePattern(
        "card",
        _DIGIT,
        r"\d(?<!\d\d)(?:\d{12,18}|\d{3}([ .-])\d{4,6}\1\d{4,5}(?:\1\d{4})?)(?!\d)",
    ),
    CandidatePattern(
        "phone",
        _DIGIT,
        r"(?=[+(\d])(?<![\w+])(?=(?:[ ()./+-]{0,2}\d){7})(?:\+\d{1,3}[ .-]?)?"
        r"(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ ./-]?\d{2,4}){1,4}(?!\w)",
    ),
    CandidatePattern(
        "national_id", _DIGIT, r"\d(?<![\w-]\d)\d\d([ -]?)\d\d\1\d{4}(?![\w-])"
    ),
    CandidatePattern(
        "iban",
        _DIGIT,
        r"[A-Z](?<!\w\w)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
    ),
    CandidatePattern(
        "secret",
        "[0-9]|[A-Z]{16}",
        r"(?<![\w-])(?=[\w-]{16})(?=[\w-]*?(?:\d|[A-Z]{16}))[\w-]{16,}+",
    ),
    CandidatePattern("secret", "[=:]", r"""(?<=[=:] ?["']?)[^\s"',;=:]{6,}+"""),
)

# Keywords preceding a span that suggest a given PII type, or suggest that it is not PII.
_PII_KEYWORDS = {
    "email": "mail|contact|write|reach|courriel|correo",
    "ip": r"\bip|host|client|server|addr",
    "card": "card|visa|amex|karte|carte|tarjeta",
    "phone": r"phone|\btel|call|mobil|fax|tél|handy|móvil",
    "national_id": "ssn|social security|national id|tax id",
    "iban": "iban|account|konto|compte|cuenta",
    "secret": r"(?:passw\w*|pwd|secret|token|key|bearer|kennwort|passe|contraseña)\W*$",
}
_NON_PII_KEYWORDS = "order|invoice|isbn|version|build|commit|sha|md5|checksum|serial|tracking|total|price|ticket"
_CHARACTER_CLASSES = (
    "[0-9]",
    "[A-Z]",
    "[a-z]",
    " ",
    r"\.",
    "-",
    ":",
    "/",
    r"[\[(]",
    r"[^\w ]",
)
_FORMAT_PATTERNS = (
    r"^\+",
    "^0",
    "^[3-6]",
    "^[0-9a-f]+$",
    "^[A-Za-z]+$",
    r"^(?:19|20)\d\d([./-])\d\d\1\d\d|^\d\d([./-])\d\d\2(?:19|20)\d\d",
    r"^(?:(?:19|20)\d\d\D?+)++$",
    r"\d{3}\)?[ .-]\d{3}[.-]\d{4}$",
    "^(?:AKIA|ASIA|AIza|gh[pos]_|sk[-_]|xox[bp]-)",
    r"(?i)\Wdot\W",
    "@|::",
)


def find_candidates(text: Column, patterns: Sequence[CandidatePattern]) -> Column:
    """Return the leftmost non-overlapping matches of each pattern as an array of structs.

    Each struct has `kind`, `strict`, `start` and `end` (zero-based code point offsets, end
    exclusive), the matched `value`, and the context `before` and `after` it, which stops at the
    adjacent match of the same pattern.
    """

    def match_pattern(pattern: CandidatePattern) -> Column:
        def with_gaps(values: Column) -> Column:
            return struct(
                lit(pattern.kind).alias("kind"),
                lit(pattern.strict).alias("strict"),
                values.alias("values"),
                when(size(values) > 0, split(text, pattern.pattern)).alias("gaps"),
            )

        return let(find_all_matches(text, pattern.pattern), with_gaps)

    match_groups = [
        when(
            text.rlike(prefilter),
            array(*(match_pattern(p) for p in patterns if p.needs == prefilter)),
        ).otherwise(array())
        for prefilter in dict.fromkeys(pattern.needs for pattern in patterns)
    ]
    matches = F.filter(concat(*match_groups), lambda found: size(found["values"]) > 0)
    return flatten(transform(matches, _add_match_offsets))


def _add_match_offsets(found: Column) -> Column:
    """Derive match offsets from cumulative match and gap lengths, as Spark does not return them."""
    values, gaps = found["values"], found["gaps"]

    def build_candidate(gap_start: Column, index: Column) -> Column:
        start = gap_start + length(gaps[index])
        return struct(
            found["kind"].alias("kind"),
            found["strict"].alias("strict"),
            start.alias("start"),
            (start + length(values[index])).alias("end"),
            values[index].alias("value"),
            right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
            left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
        )

    lengths = transform(
        values, lambda value, index: length(gaps[index]) + length(value)
    )
    return transform(exclusive_scan(lengths, lambda a, b: a + b), build_candidate)


def _passes_luhn(value: Column, min_digits: int) -> Column:
    def validate_digits(digits: Column) -> Column:
        def luhn_term(digit: Column, index: Column) -> Column:
            doubled = translate(digit, "0123456789", "0246813579")
            return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

        checksum = aggregate(
            transform(reverse(digits), luhn_term), lit(0), lambda a, b: a + b
        )
        return when(size(digits).between(min_digits, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(find_all_matches(value, _DIGIT), validate_digits)


def is_valid(candidate: Column) -> Column:
    """Return whether a `STRICT_PATTERNS` match passes validation for its PII type."""
    pii_type = candidate["kind"]
    value = candidate["value"]
    octets_in_range = forall(
        split(value, r"\."), lambda octet: octet.cast("double") <= 255
    )
    return (
        when(pii_type == "ip", octets_in_range)
        .when(pii_type == "card", _passes_luhn(value, 14))
        .when(pii_type == "phone", regexp_count(value, lit(_DIGIT)).between(10, 15))
        .otherwise(True)
    )


def extract_features(candidate: Column) -> Column:
    """Return an integer feature array encoding a candidate's PII type, format and context."""
    pii_type, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )
    has_type_keyword = coalesce(
        *(
            when(pii_type == name, before.rlike(f"(?iu){regex}"))
            for name, regex in _PII_KEYWORDS.items()
        )
    )
    format_features = [
        length(value),
        length(regexp_extract(value, r"\d+", 0)),
        length(regexp_extract(value, r"(?<!\d)\d++$", 0)),
        _passes_luhn(value, 13),
        *(regexp_count(value, lit(char_class)) for char_class in _CHARACTER_CLASSES),
        *(value.rlike(pattern) for pattern in _FORMAT_PATTERNS),
    ]
    context_features = [
        has_type_keyword,
        before.rlike(f"(?i)\\b(?:{_NON_PII_KEYWORDS})"),
        before.rlike(r"""[=:] ?["']?$"""),
        before.rlike(r"(?:[$€£#/]|\w[.,-])$"),
        after.rlike(r"^(?:[.,:/-]\w| ?(?:%|€|USD|EUR|km|kg))"),
    ]
    features = [
        *(pii_type == name for name in PII_TYPES),
        *format_features,
        *context_features,
    ]
    return array(*(feature.cast("int") for feature in features))
