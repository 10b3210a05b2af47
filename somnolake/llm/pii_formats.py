"""PII formats: how each is detected, validated, encoded as an integer and formatted back into text."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from somnolake.llm.corpus import let
from somnolake.llm.feistel import integer_divide

# Takes an integer, the two factors of its domain size and an optional tweak, and returns the permuted integer.
PermuteFn = Callable[..., Column]

MIN_DATE = "1900-01-01"
# Dates are indexed on a square grid, which covers MIN_DATE to August 2099.
DATE_GRID_SIZE = 270
# Each cycle-walking step succeeds with probability about 3/5, so exhausting this limit is extremely unlikely.
MAX_CYCLE_WALK_STEPS = 64
MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"

# US social security numbers: areas 001 to 899 excluding 666, groups from 01 and serials from 0001.
SSN_AREAS = 898
SSN_UNUSED_AREA = 666
SSN_GROUPS = 99
SSN_SERIALS = 9_999

# Country calling codes have one digit in zones 1 and 7, two digits where listed here, and otherwise three.
CALLING_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
MAILBOX_CHUNK_SIZE = 10
# Any number with this many digits fits in a long.
MAX_LONG_DIGITS = 18


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one ``kind`` of PII. ``rewrite`` returns a match's pseudonym, or null if it is invalid."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, PermuteFn], Column]


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _apply_layout(text: Column, replacement: Column, separator: str = r"\D") -> Column:
    """Replace the non-separator characters of ``text`` with those of ``replacement``, in order."""

    def substitute(new_chars: Column) -> Column:
        def replace_char(char: Column, index: Column) -> Column:
            offset = F.length(F.regexp_replace(F.left(text, index), separator, ""))
            return F.when(char.rlike(separator), char).otherwise(
                F.substring(new_chars, offset + 1, 1)
            )

        return F.array_join(F.transform(F.split(text, ""), replace_char), "")

    return let(replacement, substitute)


def _permute_numeral(
    numeral: Column, shuffle: PermuteFn, base: int = 10, tweak: Column | str = ""
) -> Column:
    """Map a numeral to a permuted value of the same length and base."""

    def permute_value(digits: Column) -> Column:
        width = F.length(digits)
        n_rows, n_cols = (
            F.pow(F.lit(base), round_fn(width / 2)).cast("long")
            for round_fn in (F.floor, F.ceil)
        )
        permuted = shuffle(F.conv(digits, base, 10).cast("long"), n_rows, n_cols, tweak)
        return F.lpad(F.lower(F.conv(permuted.cast("string"), 10, base)), width, "0")

    return let(numeral, permute_value)


def _append_luhn_digit(digits: Column) -> Column:
    def append_check_digit(payload: Column) -> Column:
        def weight_digit(digit: Column, index: Column) -> Column:
            return (
                F.when(index % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
                .otherwise(digit)
                .cast("int")
            )

        total = F.aggregate(
            F.transform(F.split(F.reverse(payload), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))

    return let(digits, append_check_digit)


def _rewrite_card(text: Column, shuffle: PermuteFn) -> Column:
    """Pseudonymise a card number, keeping the first digit (the network) and recomputing the Luhn check digit."""
    digits = _extract_digits(text)
    payload = F.left(digits, F.length(digits) - 1)
    new_payload = F.concat(
        F.left(payload, F.lit(1)),
        _permute_numeral(F.substr(payload, F.lit(2)), shuffle),
    )
    return F.when(
        _append_luhn_digit(payload) == digits,
        _apply_layout(text, _append_luhn_digit(new_payload)),
    )


def _iban_remainder(iban: Column) -> Column:
    """Compute the ISO 13616 mod-97 checksum of an IBAN without spaces. A valid IBAN yields 1."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    return F.aggregate(
        F.split(F.regexp_replace(iban, "(.{4})(.*)", "$2$1"), ""),
        F.lit(0),
        update_remainder,
    )


def _rewrite_iban(text: Column, shuffle: PermuteFn) -> Column:
    """Permute the trailing account digits and recompute the check digits, keeping the country code and any letters."""
    account = F.substr(_extract_digits(text), F.lit(3))
    prefix = F.left(account, F.length(account) - MAX_LONG_DIGITS)
    digits = F.concat(
        F.lit("00"),
        prefix,
        _permute_numeral(F.right(account, F.lit(MAX_LONG_DIGITS)), shuffle),
    )

    def set_check_digits(iban: Column) -> Column:
        return F.overlay(
            iban,
            F.format_string("%02d", 98 - _iban_remainder(F.translate(iban, " ", ""))),
            3,
        )

    return F.when(
        _iban_remainder(F.translate(text, " ", "")) == 1,
        let(_apply_layout(text, digits), set_check_digits),
    )


def _rewrite_phone(text: Column, shuffle: PermuteFn) -> Column:
    """Permute only the national number, so it gets the same pseudonym with or without a country code."""
    digits = _extract_digits(text)
    country_code = F.when(
        text.startswith("+"), F.regexp_extract(digits, CALLING_CODE, 0)
    ).otherwise("")
    national_number = _permute_numeral(
        F.substr(digits, F.length(country_code) + 1), shuffle
    )
    return F.when(
        F.length(digits).between(8, 15),
        _apply_layout(text, F.concat(country_code, national_number)),
    )


def _rewrite_ssn(text: Column, shuffle: PermuteFn) -> Column:
    area, group, serial = (F.split(text, "-")[i].cast("long") for i in range(3))
    area_rank = area - 1 - (area > SSN_UNUSED_AREA).cast("long")
    ssn_rank = (area_rank * SSN_GROUPS + group - 1) * SSN_SERIALS + serial - 1

    def format_ssn(permuted: Column) -> Column:
        new_area = integer_divide(permuted, SSN_GROUPS * SSN_SERIALS) + 1
        new_area += (new_area >= SSN_UNUSED_AREA).cast("long")
        new_group = integer_divide(permuted, SSN_SERIALS) % SSN_GROUPS + 1
        return F.format_string(
            "%03d-%02d-%04d", new_area, new_group, permuted % SSN_SERIALS + 1
        )

    is_valid = (
        area.between(1, SSN_AREAS + 1)
        & (area != SSN_UNUSED_AREA)
        & (group > 0)
        & (serial > 0)
    )
    return F.when(
        is_valid,
        let(shuffle(ssn_rank, SSN_AREAS * SSN_GROUPS, SSN_SERIALS), format_ssn),
    )


def _rewrite_ipv4(text: Column, shuffle: PermuteFn) -> Column:
    ip_int = F.aggregate(
        F.split(text, r"\."),
        F.lit(0).cast("long"),
        lambda acc, octet: acc * 256 + octet.cast("long"),
    )
    return let(
        shuffle(ip_int, 2**16, 2**16),
        lambda permuted: F.concat_ws(
            ".", *(F.shiftright(permuted, bits) % 256 for bits in (24, 16, 8, 0))
        ),
    )


def _make_date_rewriter(
    date_format: str, from_day: int = 1
) -> Callable[[Column, PermuteFn], Column]:
    """Build a date rewriter that cycle-walks until the day is at least ``from_day``, keeping the format unambiguous."""

    def rewrite(text: Column, shuffle: PermuteFn) -> Column:
        min_date = F.lit(MIN_DATE).cast("date")

        def cycle_walk(offset: Column, step: Column) -> Column:
            is_done = (step > 0) & (
                F.dayofmonth(F.date_add(min_date, offset)) >= from_day
            )
            return F.when(is_done, offset).otherwise(
                shuffle(offset, DATE_GRID_SIZE, DATE_GRID_SIZE).cast("int")
            )

        day_offset = F.datediff(F.try_to_date(text, date_format), min_date)
        new_date = F.date_add(
            min_date,
            F.aggregate(
                F.sequence(F.lit(0), F.lit(MAX_CYCLE_WALK_STEPS)),
                day_offset,
                cycle_walk,
            ),
        )
        return F.when(
            day_offset.between(0, DATE_GRID_SIZE**2 - 1),
            F.date_format(new_date, date_format),
        )

    return rewrite


def _rewrite_email(text: Column, shuffle: PermuteFn) -> Column:
    """Lowercase the local part and permute its letters and digits as base-36 numerals. The domain is unchanged."""
    local_part = F.lower(F.substring_index(text, "@", 1))
    domain = F.substring_index(text, "@", -1)
    # A single trailing character is merged into the previous chunk.
    chunk_pattern = F.lit(f".{{{MAILBOX_CHUNK_SIZE + 1}}}$|.{{1,{MAILBOX_CHUNK_SIZE}}}")
    chunks = F.regexp_extract_all(
        F.regexp_replace(local_part, "[^a-z0-9]", ""), chunk_pattern, 0
    )
    permuted_chunks = F.transform(
        chunks, lambda chunk, index: _permute_numeral(chunk, shuffle, 36, index)
    )
    return F.concat(
        _apply_layout(local_part, F.array_join(permuted_chunks, ""), "[^a-z0-9]"),
        F.lit("@"),
        domain,
    )


# If several formats match, the first takes precedence.
FORMATS = (
    PiiFormat(
        "email",
        r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _rewrite_email,
    ),
    PiiFormat(
        "card",
        r"[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
        _rewrite_card,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){1,6} ?[A-Z0-9]{3}\d(?: ?\d{1,3})?",
        _rewrite_iban,
    ),
    PiiFormat("ssn", r"\d{3}-\d{2}-\d{4}", _rewrite_ssn),
    PiiFormat("ipv4", rf"(?:{OCTET}\.){{3}}{OCTET}", _rewrite_ipv4),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
        _rewrite_phone,
    ),
    PiiFormat("phone", r"\+\d(?:(?:[ .-]| ?\(|\) ?)?\d){7,14}", _rewrite_phone),
    PiiFormat("date", r"\d{4}-\d{2}-\d{2}", _make_date_rewriter("yyyy-MM-dd")),
    PiiFormat("date", r"\d{2}\.\d{2}\.\d{4}", _make_date_rewriter("dd.MM.yyyy")),
    PiiFormat(
        "date",
        r"(?:1[3-9]|[23]\d)/\d{2}/\d{4}",
        _make_date_rewriter("dd/MM/yyyy", from_day=13),
    ),
    PiiFormat("date", r"\d{2}/\d{2}/\d{4}", _make_date_rewriter("MM/dd/yyyy")),
    PiiFormat(
        "date", rf"(?:{MONTHS}) [1-9]\d?, \d{{4}}", _make_date_rewriter("MMMM d, yyyy")
    ),
    PiiFormat(
        "date", rf"[1-9]\d? (?:{MONTHS}) \d{{4}}", _make_date_rewriter("d MMMM yyyy")
    ),
)
