"""Column expressions that generate candidate PII spans and extract their classifier features.

Every pattern is anchored, bounded or possessive, so matching takes linear time and constant stack
space even on very long sequences of letters or digits.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat,
    flatten,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from nextread.llm.spans import let, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "bank_account", "secret")

_CONTEXT_CHARACTERS = 32
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IPV4_PATTERN = rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"
_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_KEY_MARKER_PATTERN = "eyJ|-----BEGIN"


class CandidateGenerator(NamedTuple):
    """A regex ``pattern`` for candidates of ``kind``, applied only to texts matching ``trigger``."""

    kind: str
    trigger: str
    pattern: str


# Strict formats. A match that passes validation for its kind is always treated as PII.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    CandidateGenerator("phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
)

# Loose formats, which overlap each other and produce many false positives.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"[@\[(]",
        rf"(?<![\p{{L}}\w.%+-])[\p{{L}}\w.%+-]{{1,64}}+{_AT}"
        rf"[\p{{L}}\w-]{{1,63}}+(?:{_DOT}[\p{{L}}\w-]{{1,63}}+){{0,8}}",
    ),
    CandidateGenerator(
        "ip", "[0-9]", r"(?<!\d)\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}(?!\d)"
    ),
    CandidateGenerator(
        "ip", "[=:]", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    CandidateGenerator("card", "[0-9]", r"(?<!\d)\d{13,19}(?!\d)"),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<![\d-])\d{4}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![\w+])(?:\(\d{2,5}\)|\d{2,5})(?:[ ./-]\d{2,8}){1,5}(?!\w)",
    ),
    CandidateGenerator(
        "national_id", "[0-9]", r"(?<!\w)\d{3}([ -]?)\d{2}\1\d{4}(?!\w)"
    ),
    CandidateGenerator(
        "bank_account",
        "[0-9]",
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret", "[=:]", r"""(?<=[=:] ?["']?)[!#-&(-9<>-~]{5,}[!#-&*+/-9?-Za-z]"""
    ),
    CandidateGenerator("secret", "[0-9]", r"(?<![\w-])(?=[A-Za-z_-]*+\d)[\w-]{16,}+"),
    CandidateGenerator("secret", "[A-Z]{16}", r"(?<![\w-])[A-Z]{16,}+(?![\w-])"),
    # A complete JSON Web Token, and a PEM private key through its END marker or last Base64 line.
    CandidateGenerator(
        "secret", _KEY_MARKER_PATTERN, r"(?<![\w-])eyJ[\w-]++(?:\.\.?[\w-]++){1,4}"
    ),
    CandidateGenerator(
        "secret",
        _KEY_MARKER_PATTERN,
        r"-----BEGIN [A-Z\d ]{0,24}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z\d ]{1,48}-----|(?:\s++[A-Za-z\d+/=]{16,}+)++)",
    ),
)

# Features that count a pattern's matches in a candidate.
_COUNT_PATTERNS = {
    "digits": r"\d",
    "digit_groups": r"\d+",
    "small_letters": "[a-z]",
    "capitals": "[A-Z]",
    "beyond_hex": "[g-zG-Z]",
    "spaces": " ",
    "dots": _DOT,
    "dashes": "-",
    "colons": ":",
    "slashes": "/",
    "brackets": r"[\[(]",
    "dialling_prefix": r"\A[+0]",
    "card_issuer": r"\A[3-6]",
    "octets": _IPV4_PATTERN,
    "elided_zeros": "::",
    "date": r"\A(?:(?:19|20)\d\d[./-]\d\d|\d\d[./-]\d\d[./-](?:19|20)\d\d)",
    "top_level_domain": rf"{_DOT}(?!png|jpe?g|gif|svg|js|css)\p{{L}}{{2,}}\z",
    "key_prefix": r"\A(?:A[KS]IA|AIza|gh[pousr]_|[sr]k[_-]|xox[abp]-|eyJ)",
    "whole_key": r"\A(?:eyJ[\w-]++\.|-----BEGIN )",
    "bank_country": r"\A(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE)\d\d",
}
# Features that give the length of a pattern's first match in a candidate.
_LENGTH_PATTERNS = {
    "length": ".+",
    "first_group": r"\d+",
    "last_group": r"(?<!\d)\d++\z",
}
# Features that test for a pattern in a candidate's lowercased left context.
_LEFT_CONTEXT_PATTERNS = {
    "contact_cue": r"\b(?:call|phone|tel|mobile|fax|contact|telefon|téléphone|teléfono)\b\D*\z",
    "payment_cue": r"\b(?:card|visa|mastercard|amex|karte|carte|tarjeta)\b\D*\z",
    "identity_cue": r"\b(?:ssn|social security|tax id)\b\D*\z",
    "credential_cue": r"(?:pass(?:word|wort|wd)?|pwd|secret|token|[_ -]key|bearer)\W{1,5}\z",
    "ordering_cue": r"\b(?:order|invoice|isbn|sku|ref|tracking|serial|version|commit)\b\D{0,9}\z",
    "assigned": r"""(?:= ?["']?|: ?["'])\z""",
    "after_number": r"\d[.,:/-]\z",
    "after_country_code": r"\+\d{1,3} \z",
}
# Features that test for a pattern in a candidate's lowercased right context.
_RIGHT_CONTEXT_PATTERNS = {
    "before_number": r"\A[.,:/-]\d",
    "before_unit": r"\A ?(?:%|€|(?:km|kg|eur|usd)\b)",
}

FEATURES = (
    *_COUNT_PATTERNS,
    *_LENGTH_PATTERNS,
    *_LEFT_CONTEXT_PATTERNS,
    *_RIGHT_CONTEXT_PATTERNS,
    "distinct_characters",
    "passes_luhn",
)


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum of a digit string. Valid numbers give a multiple of 10."""
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    values = regexp_extract_all(reverse(digits), lit("[0-9]"), 0).cast("array<int>")
    terms = transform(
        values, lambda d, index: when(index % 2 == 1, doubled[d]).otherwise(d)
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term)


def find_strict_matches(text: Column) -> Column:
    """Return the strict-format matches that pass validation; see ``generate_candidates``."""

    def is_valid(match: Column) -> Column:
        kind = lit(list(PII_KINDS))[match["kind"]]
        value = match["value"]
        num_digits = F.length(translate(value, " ().+-", ""))
        return (
            when(kind == "ip", value.rlike(_IPV4_PATTERN))
            .when(
                kind == "card", num_digits.between(14, 19) & (luhn_sum(value) % 10 == 0)
            )
            .when(kind == "phone", num_digits.between(10, 15))
            .otherwise(True)
        )

    return F.filter(generate_candidates(text, STRICT_GENERATORS), is_valid)


def generate_candidates(
    text: Column, generators: Sequence[CandidateGenerator] = LOOSE_GENERATORS
) -> Column:
    """Return each generator's leftmost non-overlapping matches in one array, empty for null text.

    A match has ``kind`` (an index into ``PII_KINDS``), ``start`` and ``end`` in code points, its
    ``value``, and the context ``before`` and ``after`` it, truncated at the same generator's
    adjacent matches.
    """
    splits_by_trigger = {}
    for generator in generators:
        splits_by_trigger.setdefault(generator.trigger, []).append(
            _cut(text, generator)
        )
    split_arrays = [
        when(text.rlike(trigger), array(*splits)).otherwise(array())
        for trigger, splits in splits_by_trigger.items()
    ]
    return flatten(
        transform(
            F.filter(concat(*split_arrays), lambda cut: cut.isNotNull()),
            _locate_matches,
        )
    )


def describe(match: Column) -> Column:
    """Extract the ``FEATURES`` of a match from ``generate_candidates`` as an integer array."""
    value = match["value"]

    def build_features(
        patterns: dict[str, str], extractor: Callable[[str], Column]
    ) -> list[Column]:
        return [extractor(pattern).cast("int") for pattern in patterns.values()]

    return array(
        *build_features(
            _COUNT_PATTERNS, lambda pattern: regexp_count(value, lit(pattern))
        ),
        *build_features(
            _LENGTH_PATTERNS,
            lambda pattern: F.length(regexp_extract(value, pattern, 0)),
        ),
        *build_features(_LEFT_CONTEXT_PATTERNS, lower(match["before"]).rlike),
        *build_features(_RIGHT_CONTEXT_PATTERNS, lower(match["after"]).rlike),
        size(array_distinct(split(value, ""))),
        (luhn_sum(value) % 10 == 0).cast("int"),
    )


def _cut(text: Column, generator: CandidateGenerator) -> Column:
    """Split ``text`` on a generator's pattern.

    Return a struct of the ``kind``, the matched ``values`` and the ``gaps`` around them, or null if
    nothing matches.
    """

    def with_gaps(values: Column) -> Column:
        kind = lit(PII_KINDS.index(generator.kind))
        gaps = split(text, generator.pattern)
        cut = struct(kind.alias("kind"), values.alias("values"), gaps.alias("gaps"))
        return when(size(values) > 0, cut)

    return let(regexp_extract_all(text, lit(generator.pattern), 0), with_gaps)


def _locate_matches(cut: Column) -> Column:
    """Build match structs from a ``_cut`` result, deriving offsets from cumulative lengths."""
    values, gaps = cut["values"], cut["gaps"]

    def build_match(value: Column, index: Column, ends: Column) -> Column:
        return struct(
            cut["kind"].alias("kind"),
            (ends[index + 1] - F.length(value)).alias("start"),
            ends[index + 1].alias("end"),
            value.alias("value"),
            right(gaps[index], lit(_CONTEXT_CHARACTERS)).alias("before"),
            left(gaps[index + 1], lit(_CONTEXT_CHARACTERS)).alias("after"),
        )

    segment_lengths = transform(
        values, lambda value, index: F.length(gaps[index]) + F.length(value)
    )
    return let(
        prefix_scan(segment_lengths, lambda acc, length: acc + length),
        lambda ends: transform(
            values, lambda value, index: build_match(value, index, ends)
        ),
    )
