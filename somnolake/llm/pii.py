"""Replace PII in text with keyed, format-preserving pseudonyms, using only DataFrame functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.llm.corpus import let, with_struct_fields
from somnolake.llm.feistel import permute
from somnolake.llm.pii_formats import FORMATS, PiiFormat

# A match must not be part of a longer word or dotted number. A date may be followed by a time.
LEFT_BOUNDARY = r"(?<![A-Za-z0-9])(?<!\d\.)"
RIGHT_BOUNDARY = r"(?:(?=T\d\d:)|(?![A-Za-z0-9]|\.\d))"
# Every format contains a digit or an @, and most texts contain neither.
PII_PREFILTER_PATTERN = "[0-9@]"


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Pseudonymise valid card, account, phone and social security numbers, IP and e-mail addresses and dates.

    Each value is encoded as an integer within its format, permuted by a keyed Feistel network, and formatted with its
    original separators. Pseudonyms are therefore valid, collision-free and consistent across documents and
    notations, with no lookup table or shuffle. Values that fail validation, such as a card number with a wrong
    check digit or 30 February, are left unchanged. The key is visible in Spark query plans.
    Slash-separated dates are parsed month first where possible. A date that only parses day first maps to another
    such date, so its pseudonym may differ from that of the same date in other notations.

    ``pii`` lists the ``kind``, ``start`` (zero-based character offset in the new text) and ``pseudonym`` of each
    replacement, overwriting any column of that name. Null text stays null and gets an empty list. Texts are never
    truncated, and all rows and other columns are preserved.
    """
    return with_struct_fields(
        docs, _rewrite_pii(F.col("text"), key, formats, inverse=False)
    )


def restore(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Reverse ``pseudonymise``. The local parts of e-mail addresses are restored in lower case."""
    return docs.withColumn(
        "text", _rewrite_pii(F.col("text"), key, formats, inverse=True)["text"]
    )


def _rewrite_pii(
    text: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    if not key or not formats:
        raise ValueError("pseudonyms need a key and a format")
    pattern = f"{LEFT_BOUNDARY}(?:{'|'.join(pii_format.pattern for pii_format in formats)}){RIGHT_BOUNDARY}"

    def build_piece(gap: Column, match: Column) -> Column:
        return F.struct(
            gap.alias("gap"),
            match.alias("match"),
            _pseudonymise_match(match, key, formats, inverse).alias("new"),
        )

    # Splitting yields one more gap than there are matches, so the last piece has a null match.
    gaps = F.split(text, pattern)
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    rewritten = let(F.zip_with(gaps, matches, build_piece), _assemble_text_and_spans)
    unchanged = F.struct(text.alias("text"), F.array().alias("pii"))
    return F.when(text.rlike(PII_PREFILTER_PATTERN), rewritten).otherwise(unchanged)


def _pseudonymise_match(
    match: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """Return a match's ``kind`` and replacement ``value``, which is null if the match fails validation."""

    def apply_format(pii_format: PiiFormat) -> Column:
        def permute_index(
            index: Column,
            n_rows: Column | int,
            n_cols: Column | int,
            tweak: Column | str = "",
        ) -> Column:
            derived_key = F.concat_ws(
                ":", F.lit(key), F.lit(pii_format.kind), F.lit(tweak)
            )
            arguments = F.array(
                *(F.lit(arg).cast("long") for arg in (index, n_rows, n_cols))
            )
            return let(
                arguments,
                lambda args: permute(args[0], args[1], args[2], derived_key, inverse),
            )

        replacement = F.struct(
            F.lit(pii_format.kind).alias("kind"),
            pii_format.rewrite(match, permute_index).alias("value"),
        )
        return F.when(match.rlike(f"^(?:{pii_format.pattern})$"), replacement)

    return F.coalesce(*map(apply_format, formats))


def _assemble_text_and_spans(pieces: Column) -> Column:
    def render_piece(piece: Column) -> Column:
        return F.concat(
            piece["gap"], F.coalesce(piece["new"]["value"], piece["match"], F.lit(""))
        )

    def build_span(piece: Column, end_offset: Column) -> Column:
        kind = piece["new"]["kind"]
        value = piece["new"]["value"]
        return F.struct(
            kind.alias("kind"),
            (end_offset - F.length(value)).alias("start"),
            value.alias("pseudonym"),
        )

    end_offsets = _prefix_sums(
        F.transform(pieces, lambda piece: F.length(render_piece(piece)))
    )
    spans = F.filter(
        F.zip_with(pieces, end_offsets, build_span),
        lambda span: span["pseudonym"].isNotNull(),
    )
    return F.struct(
        F.array_join(F.transform(pieces, render_piece), "").alias("text"),
        spans.alias("pii"),
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling. Appending one at a time would be quadratic on long numeric tables."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(array)))), array, add_shifted
        )

    return let(values, scan)
