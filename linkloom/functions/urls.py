"""Column expressions that derive page keys, hosts and link targets from URLs and hrefs.

These are plain, case-sensitive string rules rather than RFC 3986 parsing. Keys are not trimmed, decoded or
lowercased, so they can always be traced back to the crawled text.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkloom.functions.text import WHITESPACE, lower_ascii

# Schemes stripped from keys.
SCHEMES = ("http://", "https://")
# Extensions that mark the last path segment as a file rather than a directory.
PAGE_EXTENSIONS = (".htm", ".html", ".php")
# Prefixes of hrefs that do not point to a page or to another site, respectively.
NON_PAGE_PREFIXES = ("#", "mailto", "javascript")
NON_HOST_PREFIXES = ("/", ".", "#", "javascript")
# Delimiters that terminate a page key and a host, respectively.
PAGE_DELIMITERS = "?#%"
HOST_DELIMITERS = "?#/"

# Public suffixes whose registered domains have three labels.
TWO_LABEL_SUFFIXES = ("co.uk", "co.jp", "com.au")

_CANONICAL_PAGE_PATTERN = (
    r"(?s)^(?:www\.)?([^/]*?)(?::80|:443)?(/.*?)??(?:/index\.(?:html?|php))?\z"
)


def _starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    return reduce(operator.or_, map(text.startswith, prefixes))


def _has_page_extension(text: Column) -> Column:
    return reduce(operator.or_, map(text.endswith, PAGE_EXTENSIONS))


def _strip_prefix(text: Column, prefixes: Iterable[str]) -> Column:
    candidates = (
        F.when(text.startswith(p), F.substr(text, F.lit(len(p) + 1))) for p in prefixes
    )
    return F.coalesce(*candidates, text)


def _substring_before_any(text: Column, delimiters: str) -> Column:
    return reduce(
        lambda acc, delimiter: F.substring_index(acc, delimiter, 1), delimiters, text
    )


def has_scheme(url: Column) -> Column:
    """Check whether ``url`` starts with ``http://`` or ``https://``."""
    return _starts_with_any(url, SCHEMES)


def strip_scheme(url: Column) -> Column:
    """Strip one leading ``http://`` or ``https://`` from ``url``."""
    return _strip_prefix(url, SCHEMES)


def strip_url_suffix(url: Column) -> Column:
    """Truncate ``url`` before its query string, fragment or first percent escape."""
    return _substring_before_any(url, PAGE_DELIMITERS)


def as_page_key(stripped_url: Column) -> Column:
    """Remove one trailing slash from an already stripped URL, returning null if the result is empty."""
    without_last_char = F.left(stripped_url, F.length(stripped_url) - 1)
    return F.when(
        ~stripped_url.isin("", "/"),
        F.when(stripped_url.endswith("/"), without_last_char).otherwise(stripped_url),
    )


def page_key(url: Column) -> Column:
    """Return the ``host/path`` key that identifies a fetched URL in page graphs."""
    return as_page_key(strip_url_suffix(strip_scheme(url)))


def url_host(url: Column) -> Column:
    """Return a URL's key in host graphs, preserving port, user info, case and ``www.``."""
    return _substring_before_any(strip_scheme(url), HOST_DELIMITERS)


def href_host(href: Column) -> Column:
    """Return an href's target host, or null if the href is assumed to be an internal link."""
    return F.when(~_starts_with_any(href, NON_HOST_PREFIXES), url_host(href))


def page_host(page_name: Column) -> Column:
    """Extract the host from a ``host/path`` page name."""
    return F.substring_index(page_name, "/", 1)


def canonicalize_page_name(page_name: Column) -> Column:
    """Lowercase a page name's host and strip any leading ``www.``, default port and trailing index file."""
    host = page_host(page_name)
    return F.regexp_replace(
        F.concat(lower_ascii(host), F.substr(page_name, F.length(host) + 1)),
        _CANONICAL_PAGE_PATTERN,
        "$1$2",
    )


def normalize_host(host: Column) -> Column:
    """Trim and lowercase ``host`` and strip its port, returning null if the result is not a valid hostname."""
    normalized = F.regexp_replace(
        lower_ascii(F.btrim(host, F.lit(WHITESPACE))), r":[0-9]+\z", ""
    )
    is_malformed = normalized.rlike(r"^\.|\.\.|\.\z|[\s:@]") | _has_page_extension(
        normalized
    )
    return F.when(normalized.contains(".") & ~is_malformed, normalized)


def registered_domain(
    host: Column, suffixes: Iterable[str] = TWO_LABEL_SUFFIXES
) -> Column:
    """Return the last two labels of a normalized ``host``, or the last three if those two match one of ``suffixes``."""
    last_two_labels = F.substring_index(host, ".", -2)
    return F.when(
        last_two_labels.isin(*suffixes), F.substring_index(host, ".", -3)
    ).otherwise(last_two_labels)


def is_too_short_for_host(url: Column) -> Column:
    """Check whether ``url`` is too short to determine its scheme."""
    return (F.length(url) < max(map(len, SCHEMES))) & ~url.isin(*SCHEMES)


def is_same_site(host: Column, other_host: Column) -> Column:
    """Check whether either host is a substring of the other, e.g. ``a.test`` and ``www.a.test``."""
    return host.contains(other_host) | other_host.contains(host)


def domain_label(domain: Column) -> Column:
    """Return a domain's output label, which is the text before its first dot."""
    return F.substring_index(domain, ".", 1)


def resolve_href(src: Column, href: Column) -> Column:
    """Resolve ``href`` against the page key ``src`` and return ``struct<kind, target>``.

    The first matching rule determines the kind: ``absolute``, ``ignored``, ``root``, ``sibling``, ``parent``
    or ``other``, which leaves the href unchanged. The kind is ``error`` if ``src`` has too few path segments
    to resolve a root-relative or parent-relative link.
    """

    def build_result(kind: str, target: Column | None = None) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), F.lit(target).cast("string").alias("target")
        )

    def get_base_path(num_segments: Column) -> Column:
        return F.concat(
            F.call_function("substring_index", src, F.lit("/"), num_segments),
            F.lit("/"),
        )

    absolute_prefixes = (*SCHEMES, "//")
    slash_count = F.octet_length(src) - F.octet_length(F.replace(src, F.lit("/")))
    parent_prefix_length = F.length(F.regexp_extract(href, r"^(?:\.\./)*+", 0))
    remaining_segments = slash_count - (parent_prefix_length / len("../")).cast("int")

    root = build_result("root", F.concat(page_host(src), href))
    sibling = build_result(
        "sibling",
        F.when(src.contains("/"), F.concat(get_base_path(slash_count), href)).otherwise(
            href
        ),
    )
    parent = build_result(
        "parent",
        F.concat(
            get_base_path(remaining_segments), F.substr(href, parent_prefix_length + 1)
        ),
    )
    return (
        F.when(
            _starts_with_any(href, absolute_prefixes),
            build_result("absolute", _strip_prefix(href, absolute_prefixes)),
        )
        .when(_starts_with_any(href, NON_PAGE_PREFIXES), build_result("ignored"))
        .when(
            href.startswith("/"),
            F.when(src.contains("/"), root).otherwise(build_result("error")),
        )
        .when(~href.contains("/") & _has_page_extension(href), sibling)
        .when(
            href.startswith("../") & _has_page_extension(src),
            F.when(remaining_segments > 0, parent).otherwise(build_result("error")),
        )
        .otherwise(build_result("other", href))
    )
