"""URL expressions: split, resolve, canonicalize and take the host.

URLs are split with the generic pattern of RFC 3986 (appendix B), so the
results never depend on a URL library's idea of validity, and a bad URL gives
nulls instead of failing the task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3986 appendix B: scheme, authority, path, query, fragment.
URI_PARTS = "^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\\?([^#]*))?(#(.*))?$"
_SCHEME, _AUTHORITY, _PATH, _QUERY, _FRAGMENT = 2, 4, 5, 7, 9


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(url, URI_PARTS, group)


def _has(url: Column, marker: str) -> Column:
    return url.rlike(marker)


def scheme_of(c) -> Column:
    url = _col(c)
    return F.when(_has(url, "^[A-Za-z][A-Za-z0-9+.-]*:"), _part(url, _SCHEME))


def authority_of(c) -> Column:
    """User info, host and port of a URL; empty when there are none."""
    return _part(_col(c), _AUTHORITY)


def host_of(c) -> Column:
    """Lower-cased host of a URL, without user info or port; null when there is none."""
    auth = authority_of(c)
    host = F.lower(F.regexp_replace(F.regexp_replace(auth, "^.*@", ""), ":[0-9]*$", ""))
    return F.when(host != "", host)


def query_arg(c, name: str) -> Column:
    """Value of the first query argument called `name`, or null."""
    url = _col(c)
    found = F.regexp_extract(url, f"[?&]{name}=([^&#]*)", 1)
    return F.when(url.rlike(f"[?&]{name}="), found)


def resolve_url(base, href) -> Column:
    """Resolve `href` against `base` (RFC 3986 reference resolution).

    Absolute references stay as they are; dot segments are not removed; query
    and fragment of the reference are kept.
    """
    b, h = _col(base), _col(href)
    scheme = _part(b, _SCHEME)
    origin = F.concat(scheme, F.lit("://"), _part(b, _AUTHORITY))
    path = _part(b, _PATH)
    no_fragment = F.regexp_replace(b, "#.*$", "")
    directory = F.when(path == "", F.lit("/")).otherwise(F.regexp_replace(path, "[^/]*$", ""))
    return (
        F.when(h.isNull() | b.isNull(), F.lit(None).cast("string"))
        .when(h.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), h)
        .when(h.startswith("//"), F.concat(scheme, F.lit(":"), h))
        .when(h.startswith("/"), F.concat(origin, h))
        .when(h == "", no_fragment)
        .when(h.startswith("?"), F.concat(origin, path, h))
        .when(h.startswith("#"), F.concat(no_fragment, h))
        .otherwise(F.concat(origin, directory, h))
    )


def sorted_query(query: Column) -> Column:
    """Query arguments sorted by name, then value, joined again with '&'."""
    args = F.split(query, "&")
    keyed = F.transform(
        args,
        lambda a: F.struct(
            F.substring_index(a, "=", 1).alias("name"),
            F.when(a.contains("="), F.substring(a, F.locate("=", a) + 1, F.length(a))).otherwise(F.lit("")).alias("value"),
            a.alias("raw"),
        ),
    )
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["raw"]), "&")


def canonical_url(c) -> Column:
    """Canonical form of an absolute URL, used to follow each link once.

    Fragment removed, query arguments sorted by name then value, scheme and host
    lower-cased.  Two links that differ only in fragment or argument order map to
    the same string.  Only a null URL gives null.
    """
    url = _col(c)
    query = _part(url, _QUERY)
    auth = _part(url, _AUTHORITY)
    form = F.concat(
        F.lower(_part(url, _SCHEME)),
        F.lit("://"),
        F.lower(auth),
        _part(url, _PATH),
        F.when(query != "", F.concat(F.lit("?"), sorted_query(query))).otherwise(F.lit("")),
    )
    # The inner coalesce tells Spark that a URL always has a form, so null checks of joins don't work it out.
    return F.when(url.isNotNull(), F.coalesce(form, F.lit("")))
