"""Secret detection rules, span extraction and redaction, implemented entirely in Spark SQL."""

import hashlib
import operator
from collections.abc import Callable
from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<start: int, end: int>>"
PLACEHOLDER = "[SECRET]"


@dataclass(frozen=True)
class Rule:
    """Detection rule that finds leftmost, non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match is dropped if its capture ``group`` has
    fewer than ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """Fingerprint of the rule definition, so that any change invalidates stored results."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"

    def spans(self, text: Column) -> Column:
        """Return the spans of full matches in a non-null text, as ``SPANS_SCHEMA``.

        Offsets are in code points, and end offsets are exclusive.
        """
        pattern = F.lit(self.pattern)

        def compute_spans(matches: Column) -> Column:
            gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
            lengths = F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
            candidates = F.arrays_zip(
                matches.alias("match"),
                F.regexp_extract_all(text, pattern, self.group).alias("value"),
                _prefix_scan(lengths, operator.add).alias("end"),
            )
            valid_matches = F.filter(
                candidates, lambda m: F.length(m.value) >= self.min_length
            )
            spans = F.transform(
                valid_matches, lambda m: F.struct(m.end - F.length(m.match), m.end)
            )
            return F.when(F.size(matches) > 0, spans.cast(SPANS_SCHEMA)).otherwise(
                F.array()
            )

        return _let(F.regexp_extract_all(text, pattern, 0), compute_spans)


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Publicly documented formats of common credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,31}-----",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"Bearer [\w.~+/-]{24,}=*"),
    Rule("url_password", r"://[^\s/:@]{1,64}:[^\s/:@]{1,128}@"),
    Rule(
        "service_token",
        r"(?:gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_)[\w-]{20,}",
    ),
)


def redact(text: Column, spans: Column) -> Column:
    """Replace spans with ``PLACEHOLDER``, merging overlaps. Spans must be sorted by start."""

    def replace_spans(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def redact_segment(span: Column, idx: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, idx - 1), F.lit(0))
            segment = F.concat(slice_text(prev_end, span.start), F.lit(PLACEHOLDER))
            return F.when(span.start >= prev_end, segment)

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    bindings = F.struct(
        F.split(text, "").alias("characters"),
        _prefix_scan(spans.end, F.greatest).alias("covered"),
    )
    redacted = _let(
        bindings, lambda bound: replace_spans(bound.characters, bound.covered)
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, no matter how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-empty array of counts by doubling, in O(n log n)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda x, idx: combine(x, F.coalesce(F.get(acc, idx - stride), F.lit(0))),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")), values, scan_step
    )
