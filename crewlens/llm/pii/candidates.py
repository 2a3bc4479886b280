"""Candidate PII spans and the features used to classify them.

Every pattern runs in linear time and constant stack space: quantifiers are possessive or bounded, and a match that
could begin anywhere in a run of characters is attempted only at the start of the run.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewlens.llm.columns import let, prefix_scan

CONTEXT_CHARS = 32


@dataclass(frozen=True)
class CandidatePattern:
    """A regex for one ``kind`` of PII. It runs only if the text's non-letters match the ``needs`` prefilter."""

    kind: str
    needs: str
    pattern: str


STRICT_PATTERNS = (
    CandidatePattern(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidatePattern("ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    CandidatePattern("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++"),
    CandidatePattern("phone", r"\+", r"\+[0-9][\x20().0-9-]+[0-9]"),
)

LOOSE_PATTERNS = (
    CandidatePattern(
        "email",
        "",
        r"(?i)(?<![\w.+-])[\w.+-]++(?: ?[\[({]at[\])}] ?| at | @ )[\w-]++"
        r"(?:(?: ?[\[({]dot[\])}] ?| dot |\.)[\w-]++){1,4}",
    ),
    CandidatePattern(
        "ip", ":", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    CandidatePattern("phone", "[0-9]", r"(?<![\w(])\(?\d[\d ()./-]{5,18}\d(?!\w)"),
    CandidatePattern(
        "national_id", "[0-9]", r"(?<![\w-])\d{3}[ -]?\d{2}[ -]?\d{4}(?![\w-])"
    ),
    CandidatePattern(
        "iban",
        "[0-9]",
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){1,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
    ),
    CandidatePattern(
        "birth_date",
        "[0-9]",
        r"(?<![\w./-])\d{1,4}[./-]\d{1,2}[./-]\d{1,4}(?![./-]?\w)",
    ),
    CandidatePattern(
        "secret", "[=:]", r"""(?<=[=:] ?["']?)[^\s"',;/=:][^\s"',;]{5,}+"""
    ),
    CandidatePattern(
        "secret", "", r"(?<![\w-])(?=[\w-]{20})(?![A-Za-z][a-z-]*+(?!\w))[\w-]++"
    ),
)

PII_KINDS = tuple(
    dict.fromkeys(spec.kind for spec in (*STRICT_PATTERNS, *LOOSE_PATTERNS))
)

# Context keywords that indicate each kind of PII, and keywords that indicate false positives.
_PII_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|reach",
    "ip": "ip|ipv6|address|client|host|login",
    "phone": "tel|telephone|telefon|phone|mobile|cell|fax|call|dial|whatsapp",
    "national_id": "ssn|social security|tax id|taxpayer|national id",
    "iban": "iban|account|bank|transfer",
    "birth_date": "born|birth|birthday|dob",
    "secret": "password|passwd|pwd|secret|token|key|apikey|bearer",
}
_NON_PII_CONTEXT_KEYWORDS = "order|invoice|isbn|sku|part|serial|version|build|commit|checksum|sha|md5|ticket|total|uuid|ref"

_SHAPE_PATTERNS = (
    r"^[0-9a-f]+$",
    r"^(?:\d{4}([./-])\d\d?\1\d\d?|\d\d?([./-])\d\d?\2\d{4})(?!\d)",
    r"^(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$",
    r"^0\d{1,4}[ /-]\d",
    r"^\d{3}-\d\d-\d{4}$",
    r"^(?:A[KS]IA|gh[opsu]_|sk[_-]|xox[abp]-|AIza)",
    r"::|^(?:[^:]*+:){7}",
    r"(?i)[\[({]at[\])}]| @ ",
    r"(?i)(?:\.|dot\W{1,2})(?:com|org|net|edu|gov)$",
)
_COUNT_FEATURE_PATTERNS = ("[0-9]", "[A-Z]", "[a-z]", " ", r"\.", "-", "[0-9]+")


def candidates(text: Column, specs: Sequence[CandidatePattern]) -> Column:
    """Return each pattern's leftmost non-overlapping matches: ``kind``, ``start``, ``end``, ``value`` and context.

    Offsets are zero-based in code points, with ``end`` exclusive. ``before`` and ``after`` never extend into an
    adjacent match of the same pattern. ``text`` must not be null.
    """

    def find_matches(spec: CandidatePattern, chars: Column) -> Column:
        matches = F.when(
            chars.rlike(spec.needs), F.regexp_extract_all(text, F.lit(spec.pattern), 0)
        )
        return let(
            matches,
            lambda values: F.when(
                F.size(values) > 0,
                F.struct(
                    F.lit(spec.kind).alias("kind"),
                    values.alias("values"),
                    F.split(text, spec.pattern).alias("gaps"),
                ),
            ),
        )

    non_letters = F.regexp_replace(text, r"[^!-+/-@]++", "")
    results = let(
        non_letters,
        lambda chars: F.array(*(find_matches(spec, chars) for spec in specs)),
    )
    return F.flatten(
        F.transform(
            F.filter(results, lambda result: result.isNotNull()),
            lambda result: _located(result),
        )
    )


def is_well_formed(candidate: Column) -> Column:
    """Return whether a strict candidate passes format validation: octet range, Luhn checksum or digit count."""
    kind = candidate["kind"]
    value = candidate["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    octets_valid = F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike(r"^0*+(?:25[0-5]|2[0-4]\d|1\d\d|\d?\d?)$"),
    )
    return (
        F.when(kind == "ip", octets_valid)
        .when(
            kind == "card",
            F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def features(candidate: Column) -> Column:
    """Encode a loose candidate's kind, format and context as a feature array of doubles."""
    kind = candidate["kind"]
    value = candidate["value"]
    after = candidate["after"]
    before = candidate["before"]

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(f"(?i)(?<![a-z])(?:{keywords})(?![a-z])")

    feature_cols = [
        *(kind == name for name in _PII_CONTEXT_KEYWORDS),
        F.length(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in _COUNT_FEATURE_PATTERNS),
        *(value.rlike(pattern) for pattern in _SHAPE_PATTERNS),
        F.coalesce(
            *(
                F.when(kind == name, is_preceded_by(keywords))
                for name, keywords in _PII_CONTEXT_KEYWORDS.items()
            )
        ),
        is_preceded_by(_NON_PII_CONTEXT_KEYWORDS),
        before.rlike(r"""[=:] ?["']?\z"""),
        after.rlike(r"^(?::\d| ?(?:%|EUR|USD|km|kg|bytes|people)\b)"),
    ]
    return F.array(*(feature.cast("double") for feature in feature_cols))


def _located(match_result: Column) -> Column:
    """Build candidate spans. Matches and gaps together cover the text, so their cumulative lengths give the offsets."""
    values = match_result["values"]
    gaps = match_result["gaps"]
    segment_lengths = F.transform(
        values, lambda value, i: F.length(gaps[i]) + F.length(value)
    )

    def build_spans(end_offsets: Column) -> Column:
        return F.transform(
            values,
            lambda value, i: F.struct(
                match_result["kind"].alias("kind"),
                (end_offsets[i] - F.length(value)).alias("start"),
                end_offsets[i].alias("end"),
                value.alias("value"),
                F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    return let(
        let(
            segment_lengths,
            lambda lengths: prefix_scan(lengths, lambda acc, x: acc + x),
        ),
        build_spans,
    )
