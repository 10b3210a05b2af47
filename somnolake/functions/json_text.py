"""JSON Lines validation checks that Spark's permissive readers do not perform."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_END_SENTINEL = "end_of_line_5c1f0e7a"


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only whitespace."""
    return ~line.rlike(r"(?U)\S")


def is_complete_object(line: Column) -> Column:
    """Check whether the line is exactly one JSON object. The result is never null.

    Spark's parser ignores trailing content after the first value. To detect it, the line is wrapped in an
    array with a sentinel as the second element, which the parser reaches only if the line ends with its object.
    """
    wrapped = F.concat(F.lit("["), line, F.lit(f',{{"{_END_SENTINEL}":0}}]'))
    sentinel_values = F.from_json(wrapped, f"array<struct<{_END_SENTINEL}: int>>")[
        _END_SENTINEL
    ]
    return line.rlike(r"\A\s*\{") & sentinel_values.eqNullSafe(F.expr("array(NULL, 0)"))


def field_names(json_object: Column) -> Column:
    """Return the top-level field names of a JSON object.

    ``json_object_keys`` is faster but returns null on an unquoted ``NaN``, so ``from_json`` is the fallback.
    """
    return F.coalesce(
        F.json_object_keys(json_object),
        F.map_keys(F.from_json(json_object, "map<string, string>")),
    )


def extract_unknown_fields(json_object: Column, known_fields: Sequence[str]) -> Column:
    """Return the top-level fields not in ``known_fields`` as a JSON object, or null if there are none."""

    def serialize_unknown_fields(value_type: str) -> Column:
        fields = F.from_json(json_object, f"map<string, {value_type}>")
        return F.to_json(
            F.map_filter(fields, lambda name, _: ~name.isin(*known_fields))
        )

    has_unknown_fields = (
        F.array_size(
            F.array_except(field_names(json_object), F.lit(list(known_fields)))
        )
        > 0
    )
    # Variants preserve JSON types but reject nested objects with duplicate keys; fall back to strings for those.
    return F.when(
        has_unknown_fields,
        F.coalesce(
            serialize_unknown_fields("variant"), serialize_unknown_fields("string")
        ),
    )
