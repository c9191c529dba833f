"""Format-preserving pseudonymization of PII, using only Spark built-in functions.

Regexes find candidates, which are validated per PII kind, and a keyed Feistel network maps each valid value to a
valid value of the same kind. Card numbers still have a valid check digit, dates remain valid dates, equal values
get equal pseudonyms across documents, and the mapping is reversible with the key. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    decode,
    floor,
    format_string,
    get,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_count,
    regexp_extract,
    sequence,
    split,
    struct,
    substring,
    unhex,
    when,
    zip_with,
)

from tidemark.llm.columns import bind_once, expand_struct, words
from tidemark.llm.feistel import permute

Cipher = Callable[[Column, Column], Column]

# (first code point, size) of each alphabet within which characters are permuted: digits, hexadecimal
# letters, basic Latin, and the full blocks of CJK ideographs and Hangul syllables.
DIGIT_RANGES = [(0x30, 10)]
HEX_DIGIT_RANGES = [*DIGIT_RANGES, (0x41, 6), (0x61, 6)]
ALPHABETS = [*DIGIT_RANGES, (0x41, 26), (0x61, 26), (0x4E00, 20_864), (0xAC00, 11_136)]

# Any other letter, mark or number is permuted within its Unicode category and its block of this many code points.
UNICODE_BLOCK_SIZE = 128
UNICODE_CATEGORY_PATTERNS = [
    r"[\p{Lu}\p{Lt}]",
    r"\p{Ll}",
    r"[\p{Lo}\p{Lm}]",
    r"\p{M}",
    r"\p{N}",
]

# Dates are encoded as two symbols and permuted among the 73,049 days from 1900 to 2099.
FIRST_DAY, DAY_RADICES = "1900-01-01", (17, 4297)
DATE_FORMATS_BY_SEPARATOR = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}

# The 221 dd/MM dates in a non-leap year that cannot be parsed as MM/dd.
_DAY_FIRST_DATES = [
    f"{day:%d/%m}"
    for day in (date(2001, 1, 1) + timedelta(n) for n in range(365))
    if day.day > 12
]

# Permutation cost is quadratic in the length, so long secrets are chunked. The last chunk includes the remainder.
SECRET_CHUNK_SIZE = 512

_ALNUM_CHARS = r"\p{L}\p{M}\p{N}"
_START_BOUNDARY = rf"(?<![{_ALNUM_CHARS}_])"
_HEX_GROUP = r"\p{XDigit}{1,4}+"
_END_BOUNDARY = r"(?![\p{L}\p{N}_]|[.\-/]\d)"
_ASSIGNMENT_PATTERN = r"""["']? ?[=:] ?"""
_PASSWORD_NAME = f"(?i:password|passwd){_ASSIGNMENT_PATTERN}"
_TOKEN_NAME = f"(?i:secret|token|api[_-]?key){_ASSIGNMENT_PATTERN}"
_KEY_PREFIX = r"(?:AKIA|ASIA|gh[pos]_|sk-|xox[bp]-)"


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII. `replace` returns the pseudonym for a match, or null if the match fails validation."""

    name: str
    pattern: str
    replace: Callable[[Column, Cipher], Column]


def pseudonymize(docs: DataFrame, key: str, reverse: bool = False) -> DataFrame:
    """Pseudonymize the PII in `text` and add `pii_kinds`, listing the kind of each replaced value in order.

    Supported kinds are defined in `PII_KINDS`. Candidates that fail validation, such as a card number with a wrong
    check digit or February 30, are left unchanged. With `reverse`, pseudonyms created with the same key are restored
    to their original values. The key appears in the query plan, so protect event logs as you would the key.

    Letters are permuted within their script using the JVM's Unicode tables, so pin the JVM version for as long as
    non-ASCII pseudonyms must stay consistent. A secret extends to its closing quote or the next whitespace.

    A null text stays null and has no findings, and scanning is linear in the text length. Rows are processed
    independently, regardless of id.
    """
    if not key:
        raise ValueError("the key must not be empty")
    pattern = (
        _START_BOUNDARY + "(?:" + "|".join(kind.pattern for kind in PII_KINDS) + ")"
    )

    def build_finding(value: Column) -> Column:
        cases = when(lit(False), None)
        for kind in PII_KINDS:

            def cipher(
                symbols: Column, radices: Column, kind_name: str = kind.name
            ) -> Column:
                return bind_once(
                    radices,
                    lambda bound_radices: permute(
                        symbols, bound_radices, key, lit(kind_name), reverse
                    ),
                )

            finding = struct(
                lit(kind.name).alias("kind"),
                kind.replace(value, cipher).alias("pseudonym"),
            )
            cases = cases.when(value.rlike(f"^(?:{kind.pattern})$"), finding)
        return cases

    def apply_replacements(values: Column, findings: Column) -> Column:
        replacements = zip_with(
            findings,
            values,
            lambda finding, value: coalesce(finding["pseudonym"], value),
        )
        interleaved = zip_with(
            split("text", pattern),
            replacements,
            lambda gap, value: concat_ws("", gap, value),
        )
        return struct(
            when(F.size(values) > 0, array_join(interleaved, ""))
            .otherwise(col("text"))
            .alias("text"),
            F.filter(findings, lambda finding: finding["pseudonym"].isNotNull())[
                "kind"
            ].alias("pii_kinds"),
        )

    # Prefilter: every PII kind contains one of these, and checking for them is far cheaper than the full pattern.
    candidate_text = when(col("text").rlike(rf"[0-9@=:]|{_KEY_PREFIX}"), col("text"))
    result = bind_once(
        words(candidate_text, pattern),
        lambda values: bind_once(
            F.transform(values, build_finding),
            lambda findings: apply_replacements(values, findings),
        ),
    )
    return expand_struct(docs, result)


def _permute_chars(
    value: Column,
    cipher: Cipher,
    alphabets: list[tuple[int, int]],
    any_script: bool = False,
) -> Column:
    """Permute the characters of `value` within their alphabets. Others are preserved and do not affect the cipher."""

    def locate_char(char: Column) -> Column:
        code = F.ascii(char)
        range_cases = (
            when(code.between(start, start + size - 1), _place(code - start, size))
            for start, size in alphabets
        )
        block_cases = (
            [
                when(
                    (code >= UNICODE_BLOCK_SIZE) & char.rlike(f"[{_ALNUM_CHARS}]"),
                    _position_in_block(char),
                )
            ]
            if any_script
            else []
        )
        return coalesce(*range_cases, *block_cases, _place(lit(0), 1))

    def apply_cipher(chars: Column, positions: Column) -> Column:
        permutable = F.filter(positions, lambda position: position["size"] > 1)

        def rebuild_string(symbols: Column) -> Column:
            def replace_char(char: Column, index: Column) -> Column:
                position = positions[index]
                symbol = get(
                    symbols,
                    F.size(array_remove(F.slice(positions["size"], 1, index), 1)),
                )
                range_char = _char_from_code_point(
                    F.ascii(char) - position["index"] + symbol
                )
                return when(position["size"] == 1, char).otherwise(
                    coalesce(position["alphabet"][symbol], range_char)
                )

            return array_join(F.transform(chars, replace_char), "")

        return bind_once(
            cipher(permutable["index"], permutable["size"]), rebuild_string
        )

    return bind_once(
        words(value, "(?s)."),
        lambda chars: bind_once(
            F.transform(chars, locate_char),
            lambda positions: apply_cipher(chars, positions),
        ),
    )


def _place(index: Column, size: Column | int, alphabet: Column | None = None) -> Column:
    """Build a struct for a character's position in its alphabet. `alphabet` is null for code point ranges."""
    alphabet_chars = lit(alphabet).cast("array<string>")
    return struct(
        index.cast("int").alias("index"),
        lit(size).alias("size"),
        alphabet_chars.alias("alphabet"),
    )


def _position_in_block(char: Column) -> Column:
    block_start = F.ascii(char) - F.ascii(char) % UNICODE_BLOCK_SIZE
    block = array_join(
        F.transform(
            sequence(block_start, block_start + UNICODE_BLOCK_SIZE - 1),
            _char_from_code_point,
        ),
        "",
    )
    alphabet = coalesce(
        *(
            when(char.rlike(pattern), words(block, pattern))
            for pattern in UNICODE_CATEGORY_PATTERNS
        )
    )
    return bind_once(
        alphabet,
        lambda chars: _place(array_position(chars, char) - 1, F.size(chars), chars),
    )


def _char_from_code_point(code: Column) -> Column:
    return decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32")


def _transform_middle(
    value: Column,
    prefix_pattern: str,
    suffix_pattern: str,
    transform: Callable[[Column], Column],
) -> Column:
    """Apply `transform` to the part of `value` between the matched prefix and suffix, preserving both."""
    prefix, middle, suffix = (
        regexp_extract(value, f"^({prefix_pattern})(.*?)({suffix_pattern})$", group)
        for group in (1, 2, 3)
    )
    return concat(prefix, transform(middle), suffix)


def _digits(value: Column) -> Column:
    return words(value, r"\d").cast("array<int>")


def _luhn_sum(value: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    return aggregate(
        F.transform(F.reverse(_digits(value)), apply_weight),
        lit(0),
        lambda acc, term: acc + term,
    )


def _iban_remainder(value: Column) -> Column:
    """Compute the IBAN's mod-97 remainder after moving its first four characters to the end."""
    compact = F.replace(value, lit(" "), lit(""))
    rotated = concat(substring(compact, 5, 64), substring(compact, 1, 4))
    numbers = F.transform(
        words(rotated, "."), lambda char: conv(char, 36, 10).cast("int")
    )
    return aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )


def _pseudonymize_email(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an email address, preserving the top-level domain."""
    return _transform_middle(
        value,
        "",
        r"\.[^.]+",
        lambda address: _permute_chars(address, cipher, ALPHABETS, any_script=True),
    )


def _pseudonymize_secret(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a secret, preserving the field name or issuer prefix."""

    def permute_chunks(secret: Column) -> Column:
        chunks = words(
            secret, rf".{{1,{2 * SECRET_CHUNK_SIZE - 1}}}+$|.{{{SECRET_CHUNK_SIZE}}}"
        )
        return concat_ws(
            "",
            F.transform(
                chunks,
                lambda chunk: _permute_chars(chunk, cipher, ALPHABETS, any_script=True),
            ),
        )

    return _transform_middle(
        value, f"{_PASSWORD_NAME}|{_TOKEN_NAME}|{_KEY_PREFIX}", "", permute_chunks
    )


def _secret_value_pattern(min_length: int) -> str:
    """Build a regex for a quoted value or `min_length`+ non-whitespace characters, with an alphanumeric near the start."""
    quoted_patterns = (
        rf"{quote}(?:[^{quote}\\\v]++|\\\V){{1,200}}+{quote}" for quote in "\"'"
    )
    return rf"(?=\S{{0,16}}[{_ALNUM_CHARS}])(?:{'|'.join(quoted_patterns)}|[^\s\v]{{{min_length},}}+)"


def _pseudonymize_iban(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""

    def build_iban(account: Column) -> Column:
        country = substring(value, 1, 2)
        check_digits = 98 - _iban_remainder(concat(country, lit("00"), account))
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)

    is_valid = (_iban_remainder(value) == 1) & substring(value, 3, 2).between(
        "02", "98"
    )
    return when(
        is_valid,
        bind_once(
            _permute_chars(substring(value, 5, 64), cipher, DIGIT_RANGES), build_iban
        ),
    )


def _pseudonymize_card(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a card number, recomputing the Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        return concat(
            payload, pmod(-_luhn_sum(concat(payload, lit("0"))), 10).cast("string")
        )

    payload = left(value, length(value) - 1)
    return when(
        _luhn_sum(value) % 10 == 0,
        bind_once(_permute_chars(payload, cipher, DIGIT_RANGES), append_check_digit),
    )


def _pseudonymize_phone(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a phone number, preserving +1, +7 or a delimited country code.

    This gives the national number the same pseudonym with and without the country code.
    """
    pseudonym = _transform_middle(
        value,
        r"\+[17]|\+\d{1,3}(?=[ .(-])|",
        "",
        lambda number: _permute_chars(number, cipher, DIGIT_RANGES),
    )
    return when(F.size(_digits(value)).between(8, 15), pseudonym)


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an SSN. Valid areas are 1 to 899 except 666; group and serial numbers start at 1."""
    area, group, serial = (split(value, "-")[part].cast("int") for part in range(3))
    symbols = array(area - when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            permuted[0] + when(permuted[0] < 665, 1).otherwise(2),
            permuted[1] + 1,
            permuted[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, bind_once(cipher(symbols, lit([898, 99, 9999])), format_ssn))


def _pseudonymize_ipv4(value: Column, cipher: Cipher) -> Column:
    octets = split(value, r"\.").cast("array<int>")
    return when(
        array_max(octets) < 256,
        array_join(cipher(octets, lit([256] * 4)).cast("array<string>"), "."),
    )


def _pseudonymize_ipv6(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an IPv6 address. Digits map to digits, as they distinguish addresses from names like `add::face`."""
    has_valid_group_count = ~value.contains("::") | (
        regexp_count(value, lit(_HEX_GROUP)) < 8
    )
    return when(
        has_valid_group_count & value.rlike(r"\d"),
        _permute_chars(value, cipher, HEX_DIGIT_RANGES),
    )


def _pseudonymize_day_first_date(value: Column, cipher: Cipher) -> Column:
    """Map an unambiguous dd/MM/yyyy date to another such date. February 29 maps to another leap day."""
    day_month = substring(value, 1, 5)
    year_offset = substring(value, 7, 4).cast("int") - 1900
    day_first_dates = split(lit(" ".join(_DAY_FIRST_DATES)), " ")
    day_index = array_position(day_first_dates, day_month) - 1
    leap_index = floor(year_offset / 4) - 1

    def format_regular_day(permuted: Column) -> Column:
        return concat_ws("/", day_first_dates[permuted[0]], 1900 + permuted[1])

    def format_leap_day(permuted: Column) -> Column:
        return concat_ws("/", day_month, 1904 + 4 * (7 * permuted[0] + permuted[1]))

    pseudonym = when(
        day_index >= 0,
        bind_once(
            cipher(array(day_index, year_offset), lit([len(_DAY_FIRST_DATES), 200])),
            format_regular_day,
        ),
    ).when(
        (day_month == "29/02") & (year_offset % 4 == 0) & (leap_index >= 0),
        bind_once(
            cipher(array(floor(leap_index / 7), leap_index % 7), lit([7, 7])),
            format_leap_day,
        ),
    )
    return when(year_offset.between(0, 199), pseudonym)


def _pseudonymize_date(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a date, mapping it to the same day regardless of its format."""
    epoch, (high_radix, low_radix) = lit(FIRST_DAY).cast("date"), DAY_RADICES

    def dispatch_by_format(func: Callable[[str], Column]) -> Column:
        return coalesce(
            *(
                when(value.contains(separator), func(fmt))
                for separator, fmt in DATE_FORMATS_BY_SEPARATOR.items()
            )
        )

    def parse_date(fmt: str) -> Column:
        year, month, day = (
            substring(value, fmt.index(part) + 1, len(part))
            for part in ("yyyy", "MM", "dd")
        )
        return concat_ws("-", year, month, day).try_cast("date")

    def format_date(permuted: Column) -> Column:
        iso_date = date_add(
            epoch, (permuted[0] * low_radix + permuted[1]).cast("int")
        ).cast("string")
        parts = {
            "yyyy": substring(iso_date, 1, 4),
            "MM": substring(iso_date, 6, 2),
            "dd": substring(iso_date, 9, 2),
        }
        return dispatch_by_format(
            lambda fmt: reduce(
                lambda acc, part: F.replace(acc, lit(part), parts[part]),
                parts,
                lit(fmt),
            )
        )

    def permute_date(day_offset: Column) -> Column:
        symbols = array(floor(day_offset / low_radix), day_offset % low_radix)
        return when(
            day_offset.between(0, high_radix * low_radix - 1),
            bind_once(cipher(symbols, lit([high_radix, low_radix])), format_date),
        )

    return bind_once(datediff(dispatch_by_format(parse_date), epoch), permute_date)


# Earlier patterns take precedence at the same position. Quantifiers are bounded or possessive, so scanning is linear.
PII_KINDS = [
    PiiKind(
        "email",
        rf"[{_ALNUM_CHARS}_][{_ALNUM_CHARS}._%+'-]{{0,63}}+@(?:[{_ALNUM_CHARS}-]{{1,63}}+\.){{1,8}}[\p{{L}}\p{{M}}]{{2,24}}",
        _pseudonymize_email,
    ),
    PiiKind(
        "secret",
        rf"{_PASSWORD_NAME}{_secret_value_pattern(4)}|{_TOKEN_NAME}{_secret_value_pattern(8)}|{_KEY_PREFIX}[\w-](?:\.*+[\w-]){{15,}}+",
        _pseudonymize_secret,
    ),
    PiiKind(
        "iban",
        rf"[A-Z]{{2}}\d\d(?:[A-Z\d]{{11,30}}|(?: [A-Z\d]{{4}}){{2,7}}(?: \d{{1,3}})?){_END_BOUNDARY}",
        _pseudonymize_iban,
    ),
    PiiKind(
        "card",
        rf"(?<!\d\.)(?:\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}}){_END_BOUNDARY}",
        _pseudonymize_card,
    ),
    PiiKind("ssn", rf"\d{{3}}-\d\d-\d{{4}}{_END_BOUNDARY}", _pseudonymize_ssn),
    PiiKind(
        "date", r"(?:1[3-9]|[23]\d)/\d\d/\d{4}(?!\d)", _pseudonymize_day_first_date
    ),
    PiiKind(
        "date",
        r"(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?!\d)",
        _pseudonymize_date,
    ),
    PiiKind(
        "ipv4",
        rf"(?<!\d\.)(?:(?:0|[1-9]\d?\d?)\.){{3}}(?:0|[1-9]\d?\d?){_END_BOUNDARY}",
        _pseudonymize_ipv4,
    ),
    PiiKind(
        "ipv6",
        rf"{_HEX_GROUP}(?:(?::{_HEX_GROUP}){{7}}|(?::{_HEX_GROUP}){{0,5}}:(?::{_HEX_GROUP}){{1,6}}){_END_BOUNDARY}",
        _pseudonymize_ipv6,
    ),
    PiiKind(
        "phone",
        r"(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        rf"|\+\d{{1,3}}(?: ?\(\d{{1,4}}\))?(?:[ .-]?\d){{6,12}}){_END_BOUNDARY}",
        _pseudonymize_phone,
    ),
]
