"""URL canonicalisation: map URLs that identify the same resource to a single form."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures the scheme, user info, host, port, path and query of an absolute URL.
_URL_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*@)?(\[[^\]/]*\]|[^:/?#]*)(?::0*([0-9]*))?"
    r"(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"
)
# Fast path, as most URLs are already canonical: lowercase host and no port, dot segment, escape, query or fragment.
_PLAIN_URL_PATTERN = r"^(?!.*/\.)https?://[a-z0-9.-]++/[A-Za-z0-9/._~-]*+\z"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z_]*|gclid|fbclid|msclkid)(=|$)"


def canonical_url(url: Column) -> Column:
    """Normalise a URL per RFC 3986, drop its fragment and tracking parameters, and sort other parameters by name.

    The scheme and host are lowercased; default ports, dot segments and unnecessary percent-encoding are removed.
    `http` versus `https`, a leading `www.` and a trailing slash are preserved, as servers may treat them differently.
    Values that are not absolute URLs are only trimmed, and blank values become null.
    """

    def canonicalise(text: Column) -> Column:
        return F.when(
            ~text.rlike(_PLAIN_URL_PATTERN) & text.rlike(_URL_PATTERN),
            _bind_once(_unescape(text), _normalise),
        ).otherwise(text)

    return _bind_once(
        F.nullif(F.btrim(url, F.lit(" \t\r\n<>")), F.lit("")), canonicalise
    )


def _bind_once(value: Column, func) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _unescape(url: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalise_escape(chunk: Column) -> Column:
        hex_code = F.upper(F.substring(chunk, 2, 2))
        rest = F.substr(chunk, F.lit(4))
        is_unreserved = chunk.rlike(
            "(?i)^%(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"
        )
        escaped = F.when(
            chunk.rlike("(?i)^%[0-9a-f]{2}"), F.concat(F.lit("%"), hex_code, rest)
        ).otherwise(chunk)
        return F.when(
            is_unreserved, F.concat(F.unhex(hex_code).cast("string"), rest)
        ).otherwise(escaped)

    return F.when(
        url.contains("%"),
        F.array_join(F.transform(F.split(url, "(?=%)"), normalise_escape), ""),
    ).otherwise(url)


def _normalise(url: Column) -> Column:
    scheme, user, host, port, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in range(1, 7)
    )
    origin = F.concat(
        F.lower(scheme), F.lit("://"), user, F.lower(host), F.lit(":"), port
    )
    origin = F.regexp_replace(origin, "^(http://.*):80$|^(https://.*):443$|:$", "$1$2")
    sorted_query = F.when(
        url.contains("?"),
        _bind_once(
            _sort_query_params(query), lambda params: F.when(params != "", params)
        ),
    )
    return F.concat_ws("?", F.concat(origin, _remove_dot_segments(path)), sorted_query)


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, "/[^/]*$", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), F.lit(2)), "/"
    )
    return F.aggregate(segments, F.lit(""), resolve_segment)


def _sort_query_params(query: Column) -> Column:
    """Drop empty and tracking parameters and sort the rest by name, preserving the order of repeated names."""
    params = F.filter(
        F.split(query, "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    keyed_params = F.transform(
        params,
        lambda pair, i: F.struct(
            F.substring_index(pair, "=", 1), i, pair.alias("pair")
        ),
    )
    return F.array_join(F.sort_array(keyed_params)["pair"], "&")
