"""Format-preserving pseudonymisation of PII, using only built-in DataFrame functions.

A value that passes validation for its PII type is mapped through a keyed permutation of all valid
values in that format. Pseudonyms are therefore valid and keep the original punctuation. The mapping
is consistent across documents and formats, collision-free, and reversible with the key. It needs
no shuffle or lookup table.

| Type  | Validation                              | Preserved                                      |
| ----- | --------------------------------------- | ---------------------------------------------- |
| card  | issuer digit, length and Luhn checksum  | network prefix: one digit, or two for 20 to 29 |
| iban  | remainder 1 modulo 97                   | letters                                        |
| ssn   | valid area, group and serial numbers    |                                                |
| phone | North American, or + and 8 to 15 digits | country code                                   |
| ipv4  | four octets up to 255                   | number of digits in each octet                 |
| date  | valid date from 1900 to 2099            | field widths and day/month ambiguity           |
| email | local part at a dotted domain           | domain and letters of unlisted alphabets       |

Matching is attempted at every possible start position, so adjacent numbers do not hide a value.
When valid matches overlap, the leftmost is replaced.

A digest of the key appears as a literal in the query plan, so protect event logs like the key.
"""

import re
from calendar import monthrange
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import accumulate, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    expr,
    floor,
    format_string,
    get,
    greatest,
    left,
    length,
    lit,
    lower,
    lpad,
    make_date,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_to_date,
    unhex,
    upper,
    when,
    year,
    zip_with,
)

from gradetrail.functions.arrays import let, scan_left
from gradetrail.llm.feistel import Feistel, between

_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

# Supported date formats. The first that parses is used, so 03/04/2020 is in March.
_DATE_TEMPLATES = (
    "{d}.{m}.yyyy",
    "{m}/{d}/yyyy",
    "{d}/{m}/yyyy",
    "{d} MMMM yyyy",
    "MMMM {d}, yyyy",
)
_DATE_WIDTH_VARIANTS = product(_DATE_TEMPLATES, ("dd", "d"), ("MM", "M"))
_DATE_FIELDS = {
    "yyyy": r"\d{4}",
    "MMMM": _MONTH,
    "MM": r"\d\d",
    "dd": r"\d\d",
    ".": r"\.",
}
_DATE_FORMATS = {
    fmt: re.sub(r"\w+|\.", lambda field: _DATE_FIELDS.get(field[0], r"\d"), fmt)
    for fmt in (
        *("yyyy-MM-dd", "yyyy/MM/dd", "dd-MM-yyyy"),
        *(
            template.format(d=day, m=month)
            for template, day, month in _DATE_WIDTH_VARIANTS
        ),
    )
}

# Days, encoded as 100 * month + day, are permuted only within their class. This preserves field
# widths and ensures that day and month are never swapped on parsing. Leap days map to leap days.
_DAY_CLASSES = [
    [
        100 * month + day
        for month in months
        for day in days
        if day <= monthrange(1900, month)[1]
    ]
    for months in (range(1, 10), range(10, 13))
    for days in (range(1, 10), range(10, 13), range(13, 32))
] + [[229]]
_FIRST_YEAR, _LAST_YEAR = 1900, 2099

# One- and two-digit country calling codes. All others have three digits.
_SHORT_COUNTRY_CODE = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"

# Inclusive ranges of lowercase letters or digits. Local-part characters stay within their range.
_ALPHABETS = "az 09 àö øþ αρ σω ая את ءغ في कह ぁゖ ァヺ 一龥 가힣".split()

# A local part uses either cased or uncased scripts, as uncased text may not put spaces around it.
_CASED = r"\w\p{Ll}\p{Lu}\p{M}"
_UNCASED = r"\p{Lo}\p{M}"
_EMAIL = (
    rf"(?:(?<![{_CASED}])[{_CASED}][{_CASED}.%+-]{{0,63}}+"
    rf"|(?<![{_UNCASED}])[{_UNCASED}][{_UNCASED}._-]{{0,63}}+)"
    r"@(?:[\p{L}\p{M}\d-]{1,63}+\.){1,8}(?:[\p{Ll}\p{Lu}]{2,24}|[\p{Lo}\p{M}]{2,24})"
)

_IBAN = (
    r"[A-Z]{2}(?!0[01]|99)\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
)
_MIN_IBAN_LENGTH = 15

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_PHONES = (
    r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}",
    r"\(\d{3}\) ?\d{3}[ .-]\d{4}",
    r"(?:1[.-])?[2-9]\d\d[.-][2-9]\d\d[.-]\d{4}",
    r"\+[2-9](?:[ .()-]{0,2}\d){7,14}" rf"(?![/-]\d|(?<= \d\d?) {_MONTH} \d{{4}})",
)

# National and fuel cards have 16 digits and may start with 7, 8 or 9. Long numbers starting with 1
# are usually Unix timestamps. A year followed by four more groups is not part of the card number.
_CARDS = (
    r"[2-6]\d{12,18}",
    r"[7-9]\d{15}",
    r"(?!20\d\d(?:[ -]\d{4}){4})[2-9]\d{3}(?:[ -]\d{4}){3}",
    r"3\d{3}[ -]\d{6}[ -]\d{4,5}",
)


def _characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("."), 0)


def _digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<bigint>")


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` with the corresponding element of `replacements`."""
    unmatched = split(text, pattern)
    segments = zip_with(
        unmatched, replacements.cast("array<string>"), lambda a, b: concat_ws("", a, b)
    )
    return array_join(segments, "")


def _digit_class(_digit: Column, _index: Column) -> Column:
    return between(0, 9)


def _find_symbol_class(ranges: Iterable[tuple[int, int]], symbol: Column) -> Column:
    """Return the range containing `symbol`, or a singleton range if there is none."""
    branches = (
        when(symbol.between(low, high), between(low, high)) for low, high in ranges
    )
    return coalesce(*branches, array(symbol, symbol))


def _luhn_digit(payload: Column) -> Column:
    terms = transform(reverse(payload), lambda digit, index: digit * (2 - index % 2))
    digit_sums = transform(terms, lambda term: term % 10 + floor(term / 10))
    return pmod(-aggregate(digit_sums, expr("0L"), lambda acc, x: acc + x), lit(10))


def _pseudonymise_card(network: Feistel, value: Column) -> Column:
    digits = _digits(value)
    payload = F.slice(digits, 1, size(digits) - 1)
    issuer = regexp_extract(value, r"^2?\d", 0)
    account = network.permute(
        F.slice(payload, length(issuer) + 1, 17), _digit_class, issuer
    )
    new_digits = let(
        concat(_digits(issuer), account),
        lambda new_payload: concat(new_payload, array(_luhn_digit(new_payload))),
    )
    return when(
        _luhn_digit(payload) == element_at(digits, -1),
        _replace_matches(value, r"\d", new_digits),
    )


def _modulo_97(text: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    return aggregate(_characters(replace(text, lit(" "))), lit(0), update_remainder)


def _pseudonymise_iban(network: Feistel, value: Column) -> Column:
    """Pseudonymise the longest valid prefix, as trailing groups may be an amount or a word."""

    def is_valid(prefix: Column) -> Column:
        is_long_enough = length(replace(prefix, lit(" "))) >= _MIN_IBAN_LENGTH
        rotated = concat(substr(prefix, lit(5)), left(prefix, lit(4)))
        return is_long_enough & (_modulo_97(rotated) == 1)

    def permute_iban(iban: Column) -> Column:
        country = left(iban, lit(2))
        account = substr(iban, lit(5))
        return let(
            _replace_matches(
                account, r"\d", network.permute(_digits(account), _digit_class, country)
            ),
            lambda bban: format_string(
                "%s%02d%s",
                country,
                98 - _modulo_97(concat(bban, country, lit("00"))),
                bban,
            ),
        )

    def take_groups(count: Column) -> Column:
        return call_function("substring_index", value, lit(" "), count)

    prefixes = transform(sequence(size(split(value, " ")), lit(1)), take_groups)
    return get(transform(F.slice(F.filter(prefixes, is_valid), 1, 1), permute_iban), 0)


def _pseudonymise_ssn(network: Feistel, value: Column) -> Column:
    def get_part_range(part: Column, index: Column) -> Column:
        area = when(part < 666, between(1, 665)).otherwise(between(667, 899))
        return array(area, between(1, 99), between(1, 9999))[index]

    permuted = network.permute(split(value, "-"), get_part_range, lit("ssn"))
    return let(
        permuted, lambda ssn: format_string("%03d-%02d-%04d", ssn[0], ssn[1], ssn[2])
    )


def _pseudonymise_phone(network: Feistel, value: Column) -> Column:
    def get_digit_range(digit: Column, index: Column) -> Column:
        # Never introduce a leading 0 or 1 in an area code or exchange code.
        leading_range = when(digit < 2, between(0, 1)).otherwise(between(2, 9))
        return when(index.isin(0, 3), leading_range).otherwise(between(0, 9))

    digits = _digits(value)
    normalised = regexp_replace(value, r"[^\d+(]", "")
    country_code_pattern = rf"^(?:\+|(?=1))({_SHORT_COUNTRY_CODE}|\d{{1,3}})"
    prefix_len = length(regexp_extract(normalised, country_code_pattern, 1))
    national = network.permute(
        F.slice(digits, prefix_len + 1, size(digits)), get_digit_range, lit("phone")
    )
    return _replace_matches(
        value, r"\d", concat(F.slice(digits, 1, prefix_len), national)
    )


def _pseudonymise_ip_address(network: Feistel, value: Column) -> Column:
    def get_octet_range(octet: Column, _index: Column) -> Column:
        short_range = when(octet < 10, between(0, 9)).when(octet < 100, between(10, 99))
        return short_range.otherwise(between(100, 255))

    octets = network.permute(split(value, r"\."), get_octet_range, lit("ipv4"))
    return array_join(octets.cast("array<string>"), ".")


def _pseudonymise_date(network: Feistel, value: Column) -> Column:
    days = expr(
        f"array({', '.join(str(day) for day_class in _DAY_CLASSES for day in day_class)})"
    )
    offsets = list(accumulate(map(len, _DAY_CLASSES), initial=0))

    def permute_date(parsed: Column) -> Column:
        date = parsed["date"]
        day_index = array_position(days, 100 * F.month(date) + F.day(date))
        is_leap_day = day_index == offsets[-1]
        stride = when(is_leap_day, 4).otherwise(1)

        def get_symbol_range(symbol: Column, index: Column) -> Column:
            leap_year_range = when(
                is_leap_day, between(_FIRST_YEAR // 4 + 1, _LAST_YEAR // 4)
            )
            year_range = leap_year_range.otherwise(between(_FIRST_YEAR, _LAST_YEAR))
            day_range = _find_symbol_class(
                ((start + 1, end) for start, end in pairwise(offsets)), symbol
            )
            return when(index == 0, year_range).otherwise(day_range)

        def format_date(permuted: Column) -> Column:
            month_day = element_at(days, permuted[1].cast("int"))
            new_date = make_date(
                permuted[0] * stride, floor(month_day / 100), month_day % 100
            )
            return call_function("date_format", new_date, parsed["format"])

        symbols = array(floor(year(date) / stride), day_index)
        return let(network.permute(symbols, get_symbol_range, lit("date")), format_date)

    def parse_date(fmt: str, pattern: str) -> Column:
        date = when(value.rlike(f"^{pattern}$"), try_to_date(value, fmt))
        return struct(date.alias("date"), lit(fmt).alias("format"))

    candidates = array(*(parse_date(*entry) for entry in _DATE_FORMATS.items()))
    valid = F.filter(
        candidates, lambda x: year(x["date"]).between(_FIRST_YEAR, _LAST_YEAR)
    )
    return get(transform(F.slice(valid, 1, 1), permute_date), 0)


def _pseudonymise_email(network: Feistel, value: Column) -> Column:
    def from_code_point(code_point: Column) -> Column:
        return decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")

    def is_uppercase(character: Column) -> Column:
        # Require the case mapping to round-trip, or İ would get the same pseudonyms as I.
        lowercase = from_code_point(F.ascii(lower(character)))
        return (lowercase != character) & (upper(lowercase) == character)

    def to_code_point(character: Column) -> Column:
        return F.ascii(
            when(is_uppercase(character), lower(character)).otherwise(character)
        )

    def get_alphabet_range(code_point: Column, _index: Column) -> Column:
        return _find_symbol_class(
            ((ord(first), ord(last)) for first, last in _ALPHABETS), code_point
        )

    def restore_case(code_point: Column, original: Column) -> Column:
        return when(
            is_uppercase(original), upper(from_code_point(code_point))
        ).otherwise(from_code_point(code_point))

    local_part = _characters(substring_index(value, "@", 1))
    domain = regexp_extract(value, "@.*", 0)
    code_points = network.permute(
        transform(local_part, to_code_point), get_alphabet_range, lower(domain)
    )
    return concat(
        array_join(zip_with(code_points, local_part, restore_case), ""), domain
    )


@dataclass(frozen=True)
class _PiiType:
    """A PII type's regex and its pseudonym function, which returns null for invalid values."""

    pattern: str
    pseudonym: Callable[[Feistel, Column], Column]


_PII_TYPES = {
    "email": _PiiType(_EMAIL, _pseudonymise_email),
    "iban": _PiiType(_IBAN, _pseudonymise_iban),
    "card": _PiiType("|".join(_CARDS), _pseudonymise_card),
    "ssn": _PiiType(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _pseudonymise_ssn),
    "phone": _PiiType("|".join(_PHONES), _pseudonymise_phone),
    "ipv4": _PiiType(rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymise_ip_address),
    "date": _PiiType(
        "|".join(dict.fromkeys(_DATE_FORMATS.values())), _pseudonymise_date
    ),
}

# A zero-width pattern that captures the candidate starting at each position. A value must not be
# part of a longer word or number, except that a date may be followed by a time. The first lookahead
# lets the search skip ordinary words quickly.
_PII_START = (
    r"(?<!\w)(?=[\d+(A-Z]|[\w.%-]{0,64}+[@+\P{ASCII}])(?<!\d\.)"
    f"(?=({'|'.join(pii_type.pattern for pii_type in _PII_TYPES.values())})"
    r"(?:(?=T\d\d:)|(?!\w|\.\d)))"
)


def _replace_pii(text: Column, network: Feistel) -> Column:
    """Return a struct of the rewritten `text` and the PII types (`kinds`) that were replaced."""

    def evaluate_candidate(value: Column, segment: Column) -> Column:
        """Build the match struct for `segment`, the text from this candidate to the next.

        The struct's `new` field replaces the first `length` characters of the segment.
        """

        def try_pii_type(name: str, pii_type: _PiiType) -> Column:
            pseudonym = pii_type.pseudonym(network, value)
            result = struct(lit(name).alias("kind"), pseudonym.alias("new"))
            return when(value.rlike(f"^(?:{pii_type.pattern})$"), result)

        def build_match(result: Column) -> Column:
            kind = result["kind"].alias("kind")
            pseudonym = result["new"].alias("new")
            replaced = (
                when(pseudonym.isNull(), "")
                .when(kind == "iban", pseudonym)
                .otherwise(value)
            )
            return struct(
                kind,
                pseudonym,
                length(replaced).alias("length"),
                segment.alias("piece"),
            )

        return let(
            coalesce(*(try_pii_type(*entry) for entry in _PII_TYPES.items())),
            build_match,
        )

    def update_overlap(overlap: Column, match: Column) -> Column:
        consumed = when(overlap == 0, match["length"]).otherwise(overlap)
        return greatest(consumed - length(match["piece"]), lit(0))

    def rewrite_segment(match: Column, overlap: Column) -> Column:
        no_overlap = overlap == 0
        suffix = substr(
            match["piece"], when(no_overlap, match["length"]).otherwise(overlap) + 1
        )
        return struct(
            concat_ws("", when(no_overlap, match["new"]), suffix).alias("text"),
            when(no_overlap & match["new"].isNotNull(), match["kind"]).alias("kind"),
        )

    def apply_replacements(matches: Column) -> Column:
        return zip_with(
            matches, scan_left(matches, lit(0), update_overlap), rewrite_segment
        )

    def join_segments(segments: Column) -> Column:
        kinds = coalesce(array_compact(segments["kind"]), array())
        new_text = when(
            size(kinds) > 0, substr(array_join(segments["text"], ""), lit(2))
        )
        return struct(new_text.otherwise(text).alias("text"), kinds.alias("kinds"))

    # Prepend a space so that the first segment never starts with a candidate.
    padded = concat(lit(" "), text)

    def split_and_replace(candidates: Column) -> Column:
        matches = zip_with(
            array_prepend(candidates, ""), split(padded, _PII_START), evaluate_candidate
        )
        return when(size(candidates) > 0, let(matches, apply_replacements))

    candidates = when(
        text.rlike(r"[\d@]"), regexp_extract_all(padded, lit(_PII_START), 1)
    )
    return let(let(candidates, split_and_replace), join_segments)


def pseudonymise_text(text: Column, key: str) -> Column:
    """Return a struct of the pseudonymised `text` and the replaced PII types (`kinds`), in order.

    Null text stays null, with empty `kinds`. Values that fail validation are left unchanged. The
    entire text is scanned, regardless of length.
    """
    return _replace_pii(text, Feistel(key))


def restore_text(text: Column, key: str) -> Column:
    """Replace the pseudonyms in `text` with their original values.

    If the groups of a card number or IBAN are adjacent to other numbers, part of the pseudonym and
    those numbers may pass validation together by chance and be mistaken for the value.
    """
    return _replace_pii(text, Feistel(key, inverse=True))["text"]


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """Apply `pseudonymise_text` to the `text` column of every row, keeping duplicates.

    Other columns are unchanged, regardless of their names. Empty input returns no rows.
    """
    return documents.withColumn("text", pseudonymise_text(col("text"), key)["text"])
