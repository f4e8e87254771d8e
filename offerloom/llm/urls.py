"""Normalise equivalent URLs to a canonical form."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query parameters used only for traffic attribution.
TRACKING_PARAMETERS = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

_URL_PARTS_PATTERN = (
    r"^[\s<]*([A-Za-z][A-Za-z0-9+.-]*://[^/?#\s>]*)([^?#>]*)\??([^#>]*)"
)
_UNRESERVED_HEX_PATTERN = r"(?i)^(2D|2E|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def _normalise_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalise_escape(part: Column, index: Column) -> Column:
        hex_code = F.substring(part, 1, 2)
        rest = F.substr(part, F.lit(3))
        return (
            F.when(index == 0, part)
            .when(
                part.rlike(_UNRESERVED_HEX_PATTERN),
                F.concat(F.unhex(hex_code).cast("string"), rest),
            )
            .when(
                part.rlike(r"^\p{XDigit}{2}"),
                F.concat(F.lit("%"), F.upper(hex_code), rest),
            )
            .otherwise(F.concat(F.lit("%"), part))
        )

    return F.array_join(F.transform(F.split(text, "%"), normalise_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", F.regexp_replace(acc, "/[^/]*$", ""))
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    terminated_path = F.regexp_replace(path, r"(/\.\.?)$", "$1/")
    return F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), resolve_segment
    )


def canonical_url(url: Column) -> Column:
    """Return the URL normalised according to RFC 3986, or null if it is not absolute.

    Lowercases the scheme and host, normalises percent-encoding, and removes user info, the default
    port, the fragment and dot segments. Beyond the RFC, it drops tracking parameters and sorts the
    rest. Path case, trailing slashes, ``www.`` and ``https`` are preserved because they can
    identify different pages.
    """
    origin, path, query = (
        F.regexp_extract(F.trim(url), _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    origin = F.regexp_replace(F.lower(origin), r"(?<=://).*@|\.(?=(:\d*)?$)", "")
    origin = F.regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$|:$", "$1$2")
    parameters = F.filter(
        F.split(_normalise_percent_encoding(query), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(TRACKING_PARAMETERS),
    )
    query = F.regexp_replace(F.array_join(F.sort_array(parameters), "&"), "^(?=.)", "?")
    return F.when(
        url.rlike(_URL_PARTS_PATTERN),
        F.concat(
            origin, _remove_dot_segments(_normalise_percent_encoding(path)), query
        ),
    )
