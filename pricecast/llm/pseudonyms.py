"""Format-preserving pseudonymization of personal data (PII).

A keyed permutation maps each value that passes its format's validation to another valid value of that format. It
needs no lookup table or shuffle, yet equal values get the same pseudonym in every document and distinct values never
collide. Separators are ignored, so a card number or date maps consistently however it is formatted.
"""

import math
import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricecast.llm.batches import with_batch_columns
from pricecast.llm.feistel import Permutation

_MONTHS = "January February March April May June July August September October November December".split()
_MONTH = "|".join(_MONTHS)
_FIRST_DAY = date(1900, 1, 1).toordinal()
_END_DAY = date(2100, 1, 1).toordinal()


def pseudonymize(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """Pseudonymize email addresses, IBANs, card, social security and phone numbers, IPv4 addresses and dates.

    ``pseudonyms`` lists the ``kind``, ``start`` and ``end`` of each replacement, in code points of the output text.
    Matches that fail validation are unchanged. Overlaps resolve to the leftmost match, then to the first format above.
    Texts are scanned in full; null and empty texts are unchanged and get an empty list. Rows, including duplicates, are
    processed independently, and empty input gives empty output. Other columns are preserved, except that an existing
    ``pseudonyms`` column is overwritten.
    """
    return _rewrite(docs, Permutation(key), text_col)


def restore(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """Reverse :func:`pseudonymize`. A single-digit day or month may be restored with a leading zero."""
    return _rewrite(docs, Permutation(key, direction=-1), text_col)


def _rewrite(docs: DataFrame, permutation: Permutation, text_col: str) -> DataFrame:
    if not permutation.key:
        raise ValueError("pseudonyms need a secret key")

    def rewrite_batch(batch: pa.Array) -> dict[str, list]:
        texts = batch.to_pylist()
        spans = [[]] * len(batch)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(batch, _PREFILTER_PATTERN.pattern)
        ).to_pylist():
            texts[row], spans[row] = _rewrite_text(texts[row], permutation)
        return {text_col: texts, "pseudonyms": spans}

    schema = f"`{text_col}` string, pseudonyms array<struct<kind: string, start: int, end: int>>"
    return with_batch_columns(docs, col(text_col), schema, rewrite_batch)


def _rewrite_text(
    text: str, permutation: Permutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the rewritten text and the spans of its replacements.

    No format spans multiple lines, so only lines containing a digit or ``@`` are searched.
    """
    parts, spans, output_length = [], [], 0
    for line in text.splitlines(keepends=True):
        cursor = 0
        for match in (
            _CANDIDATE_PATTERN.finditer(line) if _PREFILTER_PATTERN.search(line) else ()
        ):
            if pseudonym := _FORMATS[match.lastgroup][1](match[0], permutation):
                parts += [line[cursor : match.start()], pseudonym]
                output_length = output_length + match.start() - cursor + len(pseudonym)
                cursor = match.end()
                spans.append(
                    (match.lastgroup, output_length - len(pseudonym), output_length)
                )
        parts.append(line[cursor:])
        output_length += len(line) - cursor
    return "".join(parts), spans


def _permute_values(
    values: Sequence, domains: Sequence[Sequence], permutation: Permutation, tweak: str
) -> list:
    """Permute values jointly, each within its own domain, as the digits of one mixed-radix number."""
    number = 0
    for value, domain in zip(values, domains):
        number = number * len(domain) + domain.index(value)
    number = permutation.apply(number, math.prod(map(len, domains)), tweak)
    result = []
    for domain in reversed(domains):
        number, index = divmod(number, len(domain))
        result.append(domain[index])
    return result[::-1]


def _permute_characters(characters: str, permutation: Permutation, tweak: str) -> str:
    return "".join(
        _permute_values(
            characters,
            [_get_alphabet(character) for character in characters],
            permutation,
            tweak,
        )
    )


def _get_alphabet(character: str) -> str:
    """Return a character's replacement alphabet: digits, or letters of the same case and Unicode block.

    Punctuation maps to itself.
    """
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if character in alphabet:
            return alphabet
    if not character.isalpha():
        return character
    block = map(chr, range(ord(character) & ~0x7F, (ord(character) | 0x7F) + 1))
    return "".join(
        other
        for other in block
        if unicodedata.category(other) == unicodedata.category(character)
    )


def _strip_separators(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _restore_separators(value: str, characters: str) -> str:
    replacements = iter(characters)
    return "".join(
        next(replacements) if character.isalnum() else character for character in value
    )


def _permute_email(value: str, permutation: Permutation) -> str:
    """Permute the lowercased address and reapply the original casing, since addresses are case-insensitive."""
    prefix, _, tld = value.rpartition(".")
    lowercased = "".join(
        character.lower() if character.isascii() else character for character in prefix
    )
    permuted = _permute_characters(lowercased, permutation, f"email:{tld.lower()}")
    cased = (
        new.upper() if old in string.ascii_uppercase else new
        for old, new in zip(prefix, permuted)
    )
    return f"{''.join(cased)}.{tld}"


def _permute_iban(value: str, permutation: Permutation) -> str | None:
    def build_iban(account: str) -> str:
        remainder = (
            int(
                "".join(
                    str(int(character, 36)) for character in f"{account}{value[:2]}00"
                )
            )
            % 97
        )
        return f"{value[:2]}{98 - remainder:02}{account}"

    account = _strip_separators(value)[4:]
    if build_iban(account) != _strip_separators(value):
        return None
    return _restore_separators(
        value,
        build_iban(_permute_characters(account, permutation, f"iban:{value[:2]}")),
    )


def _permute_card(value: str, permutation: Permutation) -> str | None:
    """Permute a card number, preserving the first digit (the card network) and recomputing the Luhn check digit."""

    def add_check_digit(payload: str) -> str:
        weighted = (
            int(digit) * (2 - index % 2)
            for index, digit in enumerate(reversed(payload))
        )
        return payload + str(-sum(term // 10 + term % 10 for term in weighted) % 10)

    digits = _strip_separators(value)
    if add_check_digit(digits[:-1]) != digits:
        return None
    return _restore_separators(
        value,
        add_check_digit(
            digits[0]
            + _permute_characters(digits[1:-1], permutation, f"card:{digits[0]}")
        ),
    )


def _permute_ssn(value: str, permutation: Permutation) -> str | None:
    def is_valid_ssn(number: int) -> bool:
        area = number // 10**6
        group = number // 10**4 % 100
        serial = number % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    if not is_valid_ssn(number := int(_strip_separators(value))):
        return None
    return _restore_separators(
        value, f"{permutation.apply(number, 10**9, 'ssn', is_valid_ssn):09}"
    )


def _permute_phone(value: str, permutation: Permutation) -> str | None:
    """Permute a phone number, preserving the start of its country code: one digit in zones 1 and 7, otherwise two."""
    digits = _strip_separators(value)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_len = (
        (1 if digits[0] in "17" else 2) if value[0] == "+" else len(digits) - 10
    )
    return _restore_separators(
        value,
        digits[:prefix_len]
        + _permute_characters(digits[prefix_len:], permutation, "phone"),
    )


def _permute_ipv4(value: str, permutation: Permutation) -> str | None:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    fields = value.split(".")
    octets = [int(field) for field in fields]
    if max(octets) > 255:
        return None
    domains = [
        range(10) if octet < 10 else range(10, 100) if octet < 100 else range(100, 256)
        for octet in octets
    ]
    permuted = _permute_values(octets, domains, permutation, "ipv4")
    return ".".join(
        str(octet).zfill(len(field)) for octet, field in zip(permuted, fields)
    )


def _permute_date(value: str, permutation: Permutation) -> str | None:
    """Permute a date within 1900 to 2099. Dates with slashes are parsed month first, unless that field exceeds 12."""
    fields = re.findall(r"\w+", value)
    must_be_day_first = "/" in value and len(fields[0]) == 2 and int(fields[0]) > 12
    if fields[0].isdigit() and len(fields[0]) == 4:
        order = ("year", "month", "day")
    elif fields[0] in _MONTHS or ("/" in value and not must_be_day_first):
        order = ("month", "day", "year")
    else:
        order = ("day", "month", "year")
    numbers = [
        _MONTHS.index(field) + 1 if field in _MONTHS else int(field) for field in fields
    ]
    try:
        ordinal = date(**dict(zip(order, numbers))).toordinal()
    except ValueError:
        return None
    if not _FIRST_DAY <= ordinal < _END_DAY:
        return None

    def preserves_field_order(offset: int) -> bool:
        return not must_be_day_first or date.fromordinal(_FIRST_DAY + offset).day > 12

    permuted = date.fromordinal(
        _FIRST_DAY
        + permutation.apply(
            ordinal - _FIRST_DAY, _END_DAY - _FIRST_DAY, "date", preserves_field_order
        )
    )
    formatted_fields = (
        (
            _MONTHS[permuted.month - 1]
            if field in _MONTHS
            else str(getattr(permuted, part)).zfill(len(field))
        )
        for part, field in zip(order, fields)
    )
    return re.sub(r"\w+", lambda _: next(formatted_fields), value)


# Maps each kind to its regex and a function that returns a match's pseudonym, or None if the match is invalid.
_FORMATS: dict[str, tuple[str, Callable[[str, Permutation], str | None]]] = {
    "email": (
        r"\w[\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,63}",
        _permute_email,
    ),
    "iban": (
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        _permute_iban,
    ),
    "card": (
        r"(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})\b",
        _permute_card,
    ),
    "ssn": (r"[0-9]{3}-[0-9]{2}-[0-9]{4}\b", _permute_ssn),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
        r"|\+[1-9][0-9]{0,2}(?: ?\([0-9]{1,4}\))?(?:[ -]?[0-9]){5,12}\b(?!\.[0-9])",
        _permute_phone,
    ),
    "ipv4": (r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}\b(?!\.[0-9])", _permute_ipv4),
    "date": (
        r"[0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}(?:\b|(?=T[0-9]))"
        r"|[0-9]{1,2}(?:\.[0-9]{1,2}\.|/[0-9]{1,2}/|-[0-9]{1,2}-)[0-9]{4}\b"
        rf"|(?:(?:{_MONTH}) [0-9]{{1,2}},|[0-9]{{1,2}} (?:{_MONTH})) [0-9]{{4}}\b",
        _permute_date,
    ),
}
_PREFILTER_PATTERN = re.compile("[0-9@]")
_CANDIDATE_PATTERN = re.compile(
    r"(?<!\w)(?<![0-9]\.)(?:"
    + "|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in _FORMATS.items())
    + ")"
)
