"""URL classification using allow and block rules, with a weighted vocabulary as the fallback.

An Aho-Corasick automaton finds all terms in one pass over a URL. A URL is blocked by one strict
term, or by several distinct soft terms whose total weight reaches a threshold. Hostnames
concatenate words, so their labels are first segmented into known words. Rules are indexed by host,
so the cost per URL does not grow with the blocklist. Classification is a single scan with no
shuffle.
"""

import csv
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from importlib.resources import files
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    size,
    translate,
    when,
)

from nextread.llm.frames import add_struct_fields, arrow_schema

MAX_TERMS = 1_000_000

_FINDINGS_SCHEMA = """
    strict_terms array<string>, soft_terms array<string>, soft_weight double,
    rule string, verdict string
"""
_NON_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
# DNS limits label length. A remainder shorter than a word is treated as the term's own affix.
_MAX_LABEL_LENGTH = 63
_MIN_WORD_LENGTH = 3
_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


class UrlRule(NamedTuple):
    """An allow or block ``verdict`` for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class Vocabulary:
    """Strict terms, weighted soft terms, and ``plain`` words used only for hostname segmentation.

    A single strict term blocks a URL. Soft terms block it if at least ``min_soft_terms`` distinct
    terms match with a total weight of at least ``min_soft_weight``.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    plain: Sequence[str] = ()
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0

    @classmethod
    def from_rows(cls, rows: Iterable[tuple[str, str, float | None]]) -> "Vocabulary":
        """Build a vocabulary from (term, kind, weight) rows. A missing weight defaults to 1."""
        terms_by_kind = {"strict": {}, "soft": {}, "plain": {}}
        for term, kind, weight in rows:
            if kind not in terms_by_kind:
                raise ValueError(
                    f"the kind of {term!r} must be one of {list(terms_by_kind)}"
                )
            weight = 1.0 if weight is None else float(weight)
            terms_by_kind[kind][term] = max(
                weight, terms_by_kind[kind].get(term, weight)
            )
        return cls(
            sorted(terms_by_kind["strict"]),
            terms_by_kind["soft"],
            sorted(terms_by_kind["plain"]),
        )

    @classmethod
    def from_table(cls, df: DataFrame, max_terms: int = MAX_TERMS) -> "Vocabulary":
        """Build a vocabulary from the ``term``, ``kind`` and ``weight`` columns.

        Its size is limited to ``max_terms`` because every task holds it in memory.
        """
        terms_df = df.select("term", "kind", "weight").dropna(subset="term")
        if terms_df.count() > max_terms:
            raise ValueError(f"a vocabulary may have at most {max_terms} terms")
        return cls.from_rows(terms_df.collect())

    @classmethod
    def standard(cls) -> "Vocabulary":
        """Load the default adult, gambling, piracy and spam terms from ``url_terms.csv``."""
        lines = (
            files(__package__).joinpath("url_terms.csv").read_text("utf-8").splitlines()
        )
        return cls.from_rows(
            (term, row["kind"], row["weight"] or None)
            for row in csv.DictReader(lines)
            for term in row["terms"].split("|")
        )


class RuleIndex:
    """URL rules indexed by host."""

    def __init__(self, rules: Sequence[UrlRule]):
        self._by_host = {}
        for verdict, host, path in rules:
            self._by_host.setdefault(host.translate(_ASCII_LOWER), []).append(
                (path, verdict)
            )
        self._most_labels = max(
            (host.count(".") + 1 for host in self._by_host), default=0
        )

    def decide(self, host: str, path: str) -> tuple[str | None, str | None]:
        """Return the longest matching rule (host plus path) and its verdict, or ``(None, None)``."""
        labels = host.rsplit(".", self._most_labels)
        matches = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain in (".".join(labels[start:]) for start in range(len(labels)))
            for prefix, verdict in self._by_host.get(domain, ())
            if path.startswith(prefix)
        ]
        return max(matches)[2:] if matches else (None, None)


class TermMatcher:
    """Aho-Corasick matcher for the terms in a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._strict = set(vocabulary.strict)
        self._weights = vocabulary.soft
        self._automaton = ahocorasick.Automaton()
        for term in [*vocabulary.plain, *vocabulary.soft, *vocabulary.strict]:
            normalized = _normalize_letters(term).strip()
            for variant in normalized, normalized.replace(" ", ""):
                self._automaton.add_word(variant, (len(variant), term))
        self._automaton.make_automaton()

    def describe(self, url: str, host: str) -> tuple[list[str], list[str], float]:
        """Return the strict and soft terms matched at word boundaries, and the total soft weight."""
        segmented = (
            " ".join(self._cut(label)) for label in _normalize_letters(host).split()
        )
        text = f" {_normalize_letters(unquote(url))} / {' '.join(segmented)} "
        matched = {
            t
            for start, end, t in self._matches(text)
            if text[start - 1] == " " == text[end]
        }
        soft_terms = sorted(
            term for term in matched - self._strict if term in self._weights
        )
        return (
            sorted(matched & self._strict),
            soft_terms,
            sum(self._weights[term] for term in soft_terms),
        )

    def _matches(self, text: str) -> Iterator[tuple[int, int, str]]:
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        return ((last + 1 - length, last + 1, term) for last, (length, term) in matches)

    def _cut(self, label: str) -> list[str]:
        """Segment a label into the fewest known words, or else split off a strict prefix or suffix."""
        if len(label) > _MAX_LABEL_LENGTH:
            return [label]
        segments, fallback = {0: []}, [label]
        for start, end, term in self._matches(label):
            if start in segments and (
                end not in segments or len(segments[start]) + 1 < len(segments[end])
            ):
                segments[end] = [*segments[start], label[start:end]]
            remainders = label[:start], label[end:]
            if (
                term in self._strict
                and not all(remainders)
                and len(max(remainders)) >= _MIN_WORD_LENGTH
            ):
                fallback = [label[: start or end], label[start or end :]]
        return segments.get(len(label), fallback)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Add an allow or block ``verdict`` for each row's ``url``, with columns that explain it.

    - ``host`` runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased.
      ``path`` runs from there to ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``.
    - ``rule`` is the host and path of the longest matching rule, or null. A matching rule takes
      precedence over terms. Ties go to the rule with the longer host, then to a block rule.
    - ``strict_terms`` and ``soft_terms`` are the distinct terms matched case-insensitively in the
      full percent-decoded URL, and ``soft_weight`` is the total weight of the soft terms. A term
      must be delimited by non-letters or by word boundaries within a host label, so "sex" matches
      "freesex" but not "essex". The words of a multi-word term may be separated by any non-letters
      or concatenated.

    A null or empty URL has no terms and is allowed. Rows are classified independently, regardless
    of length, and empty input yields empty output. Every task holds all ``rules`` and the
    ``vocabulary`` (``Vocabulary.standard()`` by default) in memory.
    """
    vocabulary = vocabulary or Vocabulary.standard()
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    annotated = pages.withColumns({"host": host, "path": path})
    annotated = add_struct_fields(
        annotated, _inspect_url(url, RuleIndex(rules), vocabulary)
    )
    meets_min_terms = size("soft_terms") >= vocabulary.min_soft_terms
    meets_min_weight = col("soft_weight") >= vocabulary.min_soft_weight
    term_verdict = when(
        (size("strict_terms") > 0) | (meets_min_terms & meets_min_weight), "block"
    )
    return annotated.withColumn(
        "verdict", coalesce("verdict", term_verdict, lit("allow"))
    )


def _inspect_url(url: Column, rules: RuleIndex, vocabulary: Vocabulary) -> Column:
    """Return a ``_FINDINGS_SCHEMA`` struct for a URL. Requires ``host`` and ``path`` columns."""
    struct_type = pa.struct(arrow_schema(_FINDINGS_SCHEMA))

    def inspect_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        matcher = TermMatcher(vocabulary)
        for columns in batches:
            rows = zip(*(column.to_pylist() for column in columns), strict=True)
            findings = [
                matcher.describe(u, host) + rules.decide(host, path)
                for u, host, path in rows
            ]
            yield pa.array(findings, struct_type)

    return arrow_udf(inspect_batches, _FINDINGS_SCHEMA).asNondeterministic()(
        url, "host", "path"
    )


def _normalize_letters(text: str) -> str:
    return _NON_LETTERS.sub(" ", text.casefold())
