"""URL canonicalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from somnolake.llm.corpus import let

# Captures the scheme, host with port, path and query. User info and the fragment are not captured.
URL_PARTS_PATTERN = r"(?s)^\s*<?(?:([A-Za-z][A-Za-z0-9+.-]*)://)?(?:[^/?#@]*@)?([^/?#>\s]*)([^?#>]*)(?:\?([^#>]*))?"
# Query parameters used only to track traffic sources.
TRACKING_PARAM_PATTERN = r"(?i)^(?:utm_[a-z]+|gclid|fbclid|msclkid)(?:=|$)"


def canonical_url(url: Column | str) -> Column:
    """Return the canonical URL for use as a web archive key, or null if the URL has no host.

    ``http`` and ``https`` are treated as equivalent. The host is lowercased and stripped of ``www.`` and the default
    port. Dot segments are resolved and percent-encoding is normalised. Query parameters are sorted; tracking
    parameters and the fragment are dropped.
    """

    def canonicalise(parts: Column) -> Column:
        scheme = F.lower(parts[0])
        authority = F.lower(parts[1])
        default_port = F.when(scheme == "https", r"\.?(?::443|:)?$").otherwise(
            r"\.?(?::80|:)?$"
        )
        host = F.regexp_replace(
            F.regexp_replace(authority, r"^www\d*\.", ""), default_port, ""
        )
        scheme_prefix = F.when(
            ~scheme.isin("", "http", "https"), F.concat(scheme, F.lit("://"))
        )
        params = F.filter(
            F.split(_normalise_percent_encoding(parts[3]), "&"),
            lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN),
        )
        query = F.concat(
            F.lit("?"), F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
        )
        return F.when(
            host != "",
            F.concat_ws(
                "",
                scheme_prefix,
                host,
                _resolve_dot_segments(_normalise_percent_encoding(parts[2])),
                query,
            ),
        )

    return let(
        F.array(
            *(
                F.rtrim(F.regexp_extract(url, URL_PARTS_PATTERN, group))
                for group in range(1, 5)
            )
        ),
        canonicalise,
    )


def _normalise_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalise_token(token: Column) -> Column:
        escape = F.upper(F.left(token, F.lit(3)))
        character = F.decode(F.unhex(F.substr(escape, F.lit(2))), "ISO-8859-1")
        prefix = F.when(character.rlike("[A-Za-z0-9._~-]"), character).otherwise(escape)
        return F.when(
            escape.rlike("%[0-9A-F]{2}"), F.concat(prefix, F.substr(token, F.lit(4)))
        ).otherwise(token)

    return F.when(
        text.contains("%"),
        F.array_join(F.transform(F.split(text, "(?=%)"), normalise_token), ""),
    ).otherwise(text)


def _resolve_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, "/[^/]*$", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), F.lit(2)), "/"
    )
    return F.aggregate(segments, F.lit(""), apply_segment)
