"""Normalise texts into templates: replace numbers, names and units with typed placeholders and lowercase the rest."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from somnolake.llm.hash_filter import HashFilter
from somnolake.llm.words import (
    HASH_BASE,
    NOT_ALPHANUMERIC,
    Words,
    make_translation_table,
    lengths_to_offsets,
    split_words,
    string_hashes,
    window_hashes,
)

LITERAL, NUMBER, NAME, UNIT = range(4)
PLACEHOLDERS = ("", "<number>", "<name>", "<unit>")

# English number words, and singular units of length, mass, volume, time, money and proportion.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot yard mile acre hectare
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year dollar cent euro yen rupee percent degree
""".split()
# Abbreviations and irregular plurals of those units.
OTHER_UNIT_FORMS = "mm cm km ft mi mg kg oz lb lbs ml sec min hr hrs mph kph usd eur gbp inches feet".split()

CASE_PRESERVING_TABLE = make_translation_table(NOT_ALPHANUMERIC, lower=False)
NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"


@dataclass(frozen=True)
class Lexicon:
    """Membership filters for a benchmark's lowercase and capitalised words."""

    plain: HashFilter
    capitalised: HashFilter


@dataclass(frozen=True)
class Templates:
    """Concatenated tokens of multiple texts, each with its type (``kinds``) and lowercase hash (``values``)."""

    kinds: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def windows(self, width: int) -> np.ndarray:
        """Return the template hash of every sliding window, including windows that cross text boundaries.

        A window that is mostly placeholders would match any numeric table, so its original values are hashed instead.
        """
        is_placeholder = self.kinds != LITERAL
        masked = np.where(
            is_placeholder,
            string_hashes(pa.array(PLACEHOLDERS))[self.kinds],
            self.values,
        )
        cumulative_placeholders = lengths_to_offsets(is_placeholder)
        is_mostly_placeholders = (
            4 * (cumulative_placeholders[width:] - cumulative_placeholders[:-width])
            >= 3 * width
        )
        return np.where(
            is_mostly_placeholders,
            window_hashes(self.values, width),
            window_hashes(masked, width),
        )


def split_words_with_case(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    """Return the alphanumeric words, plus the case-folded form and a capitalisation flag for each distinct word."""
    words = split_words(
        pc.replace_substring_regex(texts, NON_ASCII_PUNCTUATION, " "),
        CASE_PRESERVING_TABLE,
    )
    casefolded = pc.replace_substring(pc.utf8_lower(words.vocabulary), "ß", "ss")
    return (
        words,
        casefolded,
        _to_numpy_mask(
            pc.utf8_is_upper(pc.utf8_slice_codeunits(words.vocabulary, 0, 1))
        ),
    )


def canonicalise(texts: pa.Array, lexicon: Lexicon) -> Templates:
    """Assign a token type to each word. Consecutive numbers, such as "1,250.5" or "twenty five", form one token.

    A name is a word that is never lowercase in the benchmark and is capitalised in the benchmark or the text.
    Benchmark words therefore get the same type regardless of their case in a text, so an uppercase copy still matches.
    """
    words, casefolded, is_capitalised = split_words_with_case(texts)
    hashes = string_hashes(casefolded)
    units = [*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS), *OTHER_UNIT_FORMS]
    is_number = pc.or_(
        pc.utf8_is_numeric(pc.utf8_slice_codeunits(casefolded, 0, 1)),
        _is_in(casefolded, NUMBER_WORDS),
    )
    is_name = ~lexicon.plain.holds(hashes) & (
        is_capitalised | lexicon.capitalised.holds(hashes)
    )
    kinds = np.select(
        [_to_numpy_mask(is_number), _to_numpy_mask(_is_in(casefolded, units)), is_name],
        [NUMBER, UNIT, NAME],
        LITERAL,
    )
    kinds = kinds.astype(np.int8)[words.codes]
    values = hashes[words.codes]

    is_continuation = np.zeros(len(kinds) + 1, bool)
    is_continuation[1:-1] = (kinds[1:] == NUMBER) & (kinds[:-1] == NUMBER)
    is_continuation[words.bounds] = False
    starts = np.flatnonzero(~is_continuation[:-1])
    continuations = np.flatnonzero(is_continuation)
    merged_hashes = values[starts]
    token_indices = np.searchsorted(starts, continuations) - 1
    np.add.at(
        merged_hashes,
        token_indices,
        values[continuations]
        * HASH_BASE ** (continuations - starts[token_indices]).astype(np.uint64),
    )
    return Templates(
        kinds[starts], merged_hashes, np.searchsorted(starts, words.bounds)
    )


def _is_in(words: pa.Array, word_list: list[str]) -> pa.Array:
    return pc.is_in(words, pa.array(word_list, words.type))


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)
