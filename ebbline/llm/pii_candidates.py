"""Candidate span generation and feature extraction for PII detection.

All patterns are possessive or bounded, and start only where a match can start, so they run in
linear time and do not overflow the stack on very long runs of letters or digits.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbline.llm.arrays import (
    bind,
    slice_chunked_text,
    chunk_text,
    prefix_scan,
    prefix_sums,
)

PII_TYPES = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
CONTEXT_CHARS = 32

# Keywords that indicate each PII type, and keywords that indicate a false positive.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "ipv6", "address", "host", "client"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "tax id"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": ("token", "secret", "password", "key", "apikey", "bearer"),
}
NEGATIVE_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "sku",
    "serial",
    "tracking",
    "ticket",
    "part",
    "version",
    "build",
    "commit",
    "checksum",
    "digest",
    "total",
    "population",
    "timestamp",
)
# Matches the entire gap between two list items: quotes, a delimiter or bullet, and a conjunction.
_SEPARATOR = (
    r"""(?i)\A(?![-*/]?\z)["']?+\s*+[-*/,;|&]?+\s*+"""
    r"""(?:(?:and|or|und|oder|et|ou|y|o)\s++)?+["']?+\z"""
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return weighted - 9 * (weighted > 9).cast("int")

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), luhn_term
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(12, 19) & _passes_luhn(_digits(value))


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


class PatternRecognizer(NamedTuple):
    """Finds leftmost, non-overlapping regex matches in texts that pass the ``sign`` prefilter."""

    kind: str
    sign: str
    pattern: str
    valid: Callable[[Column], Column] | None = None


PREFILTERS = {"at": "@", "dot": "dot", "digit": "[0-9]"}
_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_AT, _DOT = (rf"(?: ?[\[(]{word}[\])] ?| {word} )" for word in ("at", "dot"))

# Well-formed values, which are treated as PII regardless of context.
HIGH_CONFIDENCE_RECOGNIZERS = (
    PatternRecognizer(
        "email", "at", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++"
    ),
    PatternRecognizer(
        "ip", "digit", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip
    ),
    PatternRecognizer("card", "digit", r"[0-9](?:[ -]?[0-9])++", _is_card),
    PatternRecognizer("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)
# Broad patterns with many false positives. They overlap each other and the high-confidence ones.
LOW_CONFIDENCE_RECOGNIZERS = (
    PatternRecognizer(
        "email", "dot", rf"(?<!{_LOCAL}){_LOCAL}++{_AT}{_LABEL}(?:{_DOT}{_LABEL})++"
    ),
    PatternRecognizer(
        "ip", "digit", r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+"
    ),
    PatternRecognizer(
        "card", "digit", r"[0-9](?<![0-9]{2})[0-9]{3}(?:[ .-]?[0-9]{4}){3}(?![0-9])"
    ),
    PatternRecognizer(
        "phone",
        "digit",
        r"[(0-9](?<![0-9]{2})(?:(?:\) ?|[ ./-])?[0-9]){6,14}+(?![0-9])",
    ),
    PatternRecognizer(
        "ssn", "digit", r"[0-9](?<![0-9]{2})[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    PatternRecognizer(
        "iban", "digit", r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}+(?: ?[0-9]{1,3})?+"
    ),
    PatternRecognizer("secret", "digit", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{16,}+"),
)


def match_prefilters(text: Column) -> Column:
    """Return a struct of flags showing which of the cheap `PREFILTERS` the text matches."""
    return F.struct(
        *(text.rlike(pattern).alias(name) for name, pattern in PREFILTERS.items())
    )


def _extract_matches(
    text: Column, prefilter_flags: Column, recognizer: PatternRecognizer
) -> Column:
    """Return the matched ``values`` and the ``gaps`` around them, or null if nothing matches."""

    def with_gaps(values: Column) -> Column:
        valid = F.transform(values, recognizer.valid or (lambda value: F.lit(True)))
        matches = F.struct(
            F.lit(PII_TYPES.index(recognizer.kind)).alias("kind"),
            values.alias("values"),
            valid.alias("valid"),
            F.split(text, recognizer.pattern).alias("gaps"),
        )
        return F.when(F.size(values) > 0, matches)

    values = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return F.when(prefilter_flags[recognizer.sign], bind(values, with_gaps))


def _locate_matches(matches: Column, chunks: Column) -> Column:
    """Locate matches by prefix sums of lengths, to avoid rescanning a long text for each match."""
    values = matches["values"]

    def build_candidates(
        offsets: Column, lengths: Column, list_heads: Column
    ) -> Column:
        def start_offset(index: Column) -> Column:
            return offsets[index + 1] - lengths[index]

        def left_context(end: Column, min_start: Column) -> Column:
            return slice_chunked_text(
                chunks, F.greatest(end - CONTEXT_CHARS, min_start), end
            )

        def build_candidate(value: Column, index: Column) -> Column:
            end = offsets[index + 1]
            head = list_heads[index + 1].cast("int")
            # Share the list head's negative keywords only at equal length; others may be unrelated.
            caption_index = F.when(lengths[index] == lengths[head], head).otherwise(
                index
            )
            candidate = F.struct(
                matches.kind.alias("kind"),
                start_offset(index).alias("start"),
                end.alias("end"),
                value.alias("value"),
                left_context(start_offset(index), F.lit(0)).alias("before"),
                slice_chunked_text(chunks, end, end + CONTEXT_CHARS).alias("after"),
                left_context(start_offset(head), F.lit(0)).alias("lead"),
                left_context(start_offset(caption_index), offsets[caption_index]).alias(
                    "caption"
                ),
                (head < index).alias("follows"),
                F.get(list_heads, index + 2).eqNullSafe(head).alias("followed"),
            )
            return F.when(matches.valid[index], candidate)

        return F.transform(values, build_candidate)

    def length_with_gap(value: Column, index: Column) -> Column:
        return F.length(matches.gaps[index]) + F.length(value)

    def mark_list_head(value: Column, index: Column) -> Column:
        return F.when(matches.gaps[index].rlike(_SEPARATOR), 0).otherwise(index)

    positions = F.struct(
        prefix_sums(F.transform(values, length_with_gap)).alias("offsets"),
        F.transform(values, lambda value: F.length(value)).alias("lengths"),
        prefix_scan(
            F.transform(values, mark_list_head), lambda a, b: F.greatest(a, b)
        ).alias("heads"),
    )
    return bind(
        positions,
        lambda bound: build_candidates(bound.offsets, bound.lengths, bound.heads),
    )


def find_candidates(
    text: Column, prefilter_flags: Column, recognizers: Sequence[PatternRecognizer]
) -> Column:
    """Return the recognizers' valid matches across the full text.

    Each has its ``kind`` as an index into `PII_TYPES`, ``start`` and ``end`` in code points, its
    ``value``, and the context ``before`` and ``after`` it, which may include other matches.

    Matches with only a separator between them form a list; ``follows`` and ``followed`` flag
    whether an item has a predecessor or successor. A context keyword in ``lead``, the text before
    the first item, applies to the whole list. ``caption`` is searched for negative keywords. It
    stops at any earlier match outside the list, since a keyword before that refers to that match.
    """

    def drop_nulls(items: Column) -> Column:
        return F.filter(items, lambda item: item.isNotNull())

    def locate(results: Column) -> Column:
        chunks = F.when(F.size(results) > 0, chunk_text(text))
        return bind(
            chunks,
            lambda bound: F.transform(
                results, lambda result: _locate_matches(result, bound)
            ),
        )

    matches = F.array(
        *(
            _extract_matches(text, prefilter_flags, recognizer)
            for recognizer in recognizers
        )
    )
    return drop_nulls(F.flatten(bind(drop_nulls(matches), locate)))


def _contains_keyword(context: Column, keywords: Sequence[str]) -> Column:
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})")


def features(candidate: Column) -> Column:
    """Return a candidate's format and context features as an array of doubles."""
    value = candidate.value
    before = candidate.before
    after = candidate.after
    lead = candidate.lead
    is_type = {
        pii_type: candidate.kind == index for index, pii_type in enumerate(PII_TYPES)
    }

    def contains_context_keyword(context: Column) -> Column:
        by_type = (
            F.when(
                is_type[pii_type],
                _contains_keyword(context, CONTEXT_KEYWORDS[pii_type]),
            )
            for pii_type in PII_TYPES
        )
        return F.coalesce(*by_type)

    has_negative_keyword = _contains_keyword(candidate.caption, NEGATIVE_KEYWORDS)
    has_context_keyword = contains_context_keyword(
        F.when(has_negative_keyword, candidate.caption).otherwise(lead)
    )
    passes_checksum = (is_type["card"] & _is_card(value)) | (
        is_type["iban"] & _passes_mod_97(value)
    )
    count_patterns = (
        "[0-9]",
        "[A-Z]",
        "[g-z]",
        " ",
        "-",
        r"\.",
        ":",
        r"[(\[]",
        "[0-9A-Za-z]+",
    )
    feature_cols = [
        *is_type.values(),
        F.length(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in count_patterns),
        F.length(F.regexp_extract(value, "[0-9A-Za-z]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "[0-9A-Za-z]+", 0)),
        value.startswith("0"),
        value.contains("::"),
        value.rlike("^(?:AKIA|ghp_|sk[-_]|xox[bp]-)"),
        passes_checksum,
        has_context_keyword,
        has_negative_keyword,
        lead.rlike(r"""[=:] ?["']?\z"""),
        ~candidate.follows & before.rlike(r"(?:[\w/]|\w[.-]|[0-9] )\z"),
        ~candidate.followed & after.rlike(r"\A(?:[\w/]|[.:-]\w| [0-9])"),
    ]
    return F.array(*(feature.cast("double") for feature in feature_cols))
