"""Secret detection and redaction using only native Spark expressions, without a shuffle.

Known formats are detected by regex. Other secrets are detected by entropy: a window slides over each long run of a
character class, and the run is reported if any window's Shannon entropy reaches the class's threshold.
Entropy detection needs at least 20 characters for a single-case key, and 24 for a mixed-case key.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    char,
    col,
    concat,
    element_at,
    get,
    greatest,
    least,
    length,
    lit,
    overlay,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from pricecast.llm.columns import (
    to_code_points,
    slice_code_points,
    let,
    null_to_empty,
    prefix_scan,
    with_struct_fields,
)


@dataclass(frozen=True)
class SecretPattern:
    """A regex for a known secret format.

    ``group`` captures the value and must end the match. Values shorter than ``min_length`` are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet and an entropy threshold, in bits, that a random window drawn from it nearly always reaches."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    def __post_init__(self) -> None:
        if not self.alphabet.isascii() or not 0 < self.window < 128:
            raise ValueError(
                "a class needs an ASCII alphabet and a window of 1 to 127 characters"
            )

    @property
    def pattern(self) -> str:
        char_pattern = (
            "["
            + "".join(f"\\x{ord(character):02x}" for character in self.alphabet)
            + "]"
        )
        return f"(?<!{char_pattern}){char_pattern}{{{self.window},}}"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)
CLASSES = (
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
    CharacterClass("entropy_base32", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass("entropy_base36", string.ascii_lowercase + string.digits, 20, 3.3),
)
# Known false positives: runs that have high entropy but are harmless. A pattern may match anywhere in the run.
ALLOW_LIST = {
    "uuid": r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    "number": r"^[0-9+/_-]++$",
    "one case": r"^(?:[A-Z]?[a-z+/_-]++|[A-Z+/_-]++)$",
    "words and paths": r"^(?:[A-Z]?[a-z]{2,}+|[+/_-][a-zA-Z]?[0-9]++|[+/_-])++[0-9]{0,4}$",
    "placeholder": r"(?i)example|sample|dummy|placeholder|changeme|xxxxxx",
    "alphabet": r"(?i)abcdefgh|01234567|12345678",
    "integrity digest": r"^sha(?:1|256|384|512)-",
}

_MATCHES_SCHEMA = "array<struct<whole: string, value: string, end: int>>"


def find_secrets(
    docs: DataFrame, text_col: str = "text", allow: Sequence[str] = ()
) -> DataFrame:
    """Add a ``secrets`` column with the :func:`secret_spans` of the full text. ``allow`` extends :data:`ALLOW_LIST`.

    Null and empty texts get an empty array. Rows, including duplicates, are scanned independently, and empty input
    gives empty output. Other columns are preserved, nulls included, but an existing ``secrets`` column is overwritten.
    """
    return with_struct_fields(
        docs,
        struct(secret_spans(null_to_empty(text_col), allow=allow).alias("secrets")),
    )


def redact_secrets(
    docs: DataFrame,
    text_col: str = "text",
    allow: Sequence[str] = (),
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret value with ``placeholder``, merging overlaps. All other text and null texts are unchanged."""

    def redact_spans(spans: Column) -> Column:
        def join_gaps(code_points: Column, max_ends: Column) -> Column:
            def gap_with_placeholder(span: Column, index: Column) -> Column:
                return when(
                    span.start >= max_ends[index],
                    concat(
                        slice_code_points(code_points, max_ends[index], span.start),
                        lit(placeholder),
                    ),
                )

            suffix = slice_code_points(
                code_points, element_at(max_ends, -1), length(text_col)
            )
            return concat(
                array_join(transform(spans, gap_with_placeholder), ""), suffix
            )

        max_ends = prefix_scan(transform(spans, lambda span: span.end), greatest)
        redacted = let(
            to_code_points(text_col),
            lambda code_points: let(
                max_ends, lambda ends: join_gaps(code_points, ends)
            ),
        )
        return when(size(spans) > 0, redacted).otherwise(col(text_col))

    value_spans = secret_spans(null_to_empty(text_col), allow=allow, values_only=True)
    return with_struct_fields(
        docs, struct(let(value_spans, redact_spans).alias(text_col))
    )


def secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CLASSES,
    allow: Sequence[str] = (),
    values_only: bool = False,
) -> Column:
    """Return an array of spans (``kind``, ``start``, ``end``) in code points, sorted by start and then detector order.

    Pattern matches are always reported. A high-entropy run is skipped if it is allowlisted or an earlier detector has
    the same span. A pattern's span is its full match, such as ``token = "value``, or just the value if ``values_only``.
    """
    allow_regex = "|".join(
        f"(?:{pattern})" for pattern in (*ALLOW_LIST.values(), *allow)
    )
    kinds = lit([detector.kind for detector in (*patterns, *classes)])
    span_arrays = [
        _pattern_spans(text, pattern, rank, values_only)
        for rank, pattern in enumerate(patterns)
    ]
    if classes:
        # Most texts have no long run at all, so prefilter with a single scan for the union of the classes.
        alphabet = "".join(
            sorted(
                {
                    character
                    for char_class in classes
                    for character in char_class.alphabet
                }
            )
        )
        union_class = CharacterClass(
            "any", alphabet, min(char_class.window for char_class in classes), 0
        )
        runs = [
            _entropy_spans(text, char_class, rank, allow_regex)
            for rank, char_class in enumerate(classes, len(patterns))
        ]
        span_arrays.append(
            when(text.rlike(union_class.pattern), concat(*runs)).otherwise(array())
        )

    def deduplicate_spans(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            previous = get(spans, index - 1)
            return (span.rank < len(patterns)) | ~(
                previous.start.eqNullSafe(span.start) & (previous.end == span.end)
            )

        return transform(
            F.filter(spans, should_keep),
            lambda span: _struct(start=span.start, rank=span.rank, end=span.end),
        )

    sorted_spans = sort_array(let(sort_array(concat(*span_arrays)), deduplicate_spans))
    return transform(
        sorted_spans,
        lambda span: _struct(
            kind=get(kinds, span.rank), start=span.start, end=span.end
        ),
    )


def peak_entropy(run: Column, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over sliding windows of an ASCII string.

    The entropy is ``log2(w) - sum(c * log2(c)) / w`` for window size ``w`` and character counts ``c``. Each step
    removes one character and adds one, so only two terms of the sum are updated. The counts are stored as the
    characters of a string.
    """
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 1)]
    term_deltas = lit([next_term - term for term, next_term in zip(terms, terms[1:])])

    def update_count(histogram: Column, slot: Column, delta: int) -> Column:
        def apply_delta(count: Column) -> Column:
            counts = overlay(histogram.counts, char(count + delta), slot)
            return _struct(
                counts=counts,
                total=histogram.total + delta * get(term_deltas, count + min(delta, 0)),
            )

        return let(F.ascii(substring(histogram.counts, slot, 1)), apply_delta)

    def compute_max_entropy(slots: Column) -> Column:
        def slide_window(state: Column, position: Column) -> Column:
            def update_minimum(histogram: Column) -> Column:
                return _struct(
                    tally=histogram,
                    least=when(
                        position >= window - 1, least(state.least, histogram.total)
                    ),
                )

            after_removal = when(
                position >= window,
                update_count(state.tally, slots[position - window], -1),
            )
            return let(
                let(
                    after_removal.otherwise(state.tally),
                    lambda histogram: update_count(histogram, slots[position], 1),
                ),
                update_minimum,
            )

        initial_state = _struct(
            tally=_struct(counts=lit("\0" * 128), total=lit(0.0)),
            least=lit(None).cast("double"),
        )
        return (
            math.log2(window)
            - aggregate(
                sequence(lit(0), size(slots) - 1), initial_state, slide_window
            ).least
            / window
        )

    return let(
        transform(split(run, ""), lambda character: F.ascii(character) + 1),
        compute_max_entropy,
    )


def _pattern_spans(
    text: Column, secret_pattern: SecretPattern, rank: int, values_only: bool
) -> Column:
    matches = _find_matches(text, secret_pattern.pattern, secret_pattern.group)
    valid_matches = F.filter(
        matches, lambda match: length(match.value) >= secret_pattern.min_length
    )
    return _matches_to_spans(valid_matches, rank, "value" if values_only else "whole")


def _entropy_spans(
    text: Column, char_class: CharacterClass, rank: int, allow_regex: str
) -> Column:
    def is_secret(run: Column) -> Column:
        return ~run.value.rlike(allow_regex) & (
            peak_entropy(run.value, char_class.window) >= char_class.min_bits
        )

    return _matches_to_spans(
        F.filter(_find_matches(text, char_class.pattern, 0), is_secret), rank
    )


def _matches_to_spans(matches: Column, rank: int, field: str = "whole") -> Column:
    return transform(
        matches,
        lambda m: _struct(start=m.end - length(m[field]), end=m.end, rank=lit(rank)),
    )


def _find_matches(text: Column, pattern: str, group: int) -> Column:
    """Return the full text (``whole``), captured ``value`` and ``end`` offset of each leftmost non-overlapping match.

    Spark does not return match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def with_end_offsets(matches: Column) -> Column:
        strides = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        ends = F.slice(
            prefix_scan(strides, lambda acc, stride: acc + stride), 2, size(matches)
        )
        values = regexp_extract_all(text, lit(pattern), group) if group else matches
        return when(
            size(matches) > 0, arrays_zip(matches, values, ends).cast(_MATCHES_SCHEMA)
        ).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), with_end_offsets)


def _struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])
