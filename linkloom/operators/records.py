"""Parse raw crawl records or raw HTML into pages: rows with a ``page_url`` and a ``links`` array."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.html import extract_anchor_hrefs
from linkloom.operators.columns import compute_once

# The content type of link metadata, the tag and attribute of an anchor, and the JSON paths of the
# page URL and the links in a WAT body.
JSON_TYPE = "application/json"
ANCHOR_PATH = "A@/href"
URL_KEYS = ("Envelope", "WARC-Header-Metadata", "WARC-Target-URI")
LINKS_KEYS = (
    "Envelope",
    "Payload-Metadata",
    "HTTP-Response-Metadata",
    "HTML-Metadata",
    "Links",
)

LINKS_TYPE = "array<struct<path: string, url: string>>"
WAT_SCHEMA = f"""
    Envelope struct<
        `WARC-Header-Metadata`: struct<`WARC-Target-URI`: string>,
        `Payload-Metadata`: struct<
            `HTTP-Response-Metadata`: struct<`HTML-Metadata`: struct<Links: {LINKS_TYPE}>>>>,
    _misfit string
"""
_STRICT_JSON = {
    "columnNameOfCorruptRecord": "_misfit",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # By default the parser treats very long or deeply nested values as malformed JSON.
    **dict.fromkeys(("maxStringLen", "maxNestingDepth", "maxNumLen"), str(2**31 - 1)),
}


def is_json() -> Column:
    """Whether a record's content type is exactly ``application/json``."""
    return F.col("content_type") == JSON_TYPE


def is_incomplete(link: Column) -> Column:
    """Return whether a link entry, anchor or not, is missing its path or URL."""
    return link["path"].isNull() | link["url"].isNull()


def is_anchor(path: Column, href: Column) -> Column:
    """Return whether a link is an anchor with a non-empty href; never null."""
    return F.coalesce((path == ANCHOR_PATH) & (href != ""), F.lit(False))


def filter_json_records(records: DataFrame) -> DataFrame:
    """Keep only the JSON records, which hold link metadata."""
    return records.filter(is_json())


def parse_wat(records: DataFrame) -> DataFrame:
    """Add ``page_url``, ``links`` and ``status`` to records with ``content_type`` and ``payload``.

    The status is ``malformed``, ``no_url``, ``no_links`` or ``ok``, and null for other content
    types. Bodies are parsed once against a schema of just the two required paths. The few that do not
    match it are reparsed as variants, which distinguishes malformed JSON from a type mismatch and
    preserves the fields around a mismatched value.
    """
    body = F.when(is_json(), F.make_valid_utf8(F.col("payload").cast("string")))
    typed = F.col("_typed")
    corrupt_record = F.col("_typed._misfit")
    variant = F.col("_loose")
    parsed = compute_once(records, _typed=F.from_json(body, WAT_SCHEMA, _STRICT_JSON))
    parsed = compute_once(
        parsed,
        _loose=F.when(
            corrupt_record.rlike(r"^\s*\{"), F.try_parse_json(corrupt_record)
        ),
    )

    def get_field(keys: tuple[str, ...], data_type: str) -> Column:
        path = "$" + "".join(f"['{key}']" for key in keys)
        typed_value = reduce(lambda parent, key: parent[key], keys, typed)
        return F.when(corrupt_record.isNull(), typed_value).otherwise(
            F.try_variant_get(variant, path, data_type)
        )

    status = (
        F.when(
            typed.isNull() | (corrupt_record.isNotNull() & variant.isNull()),
            "malformed",
        )
        .when(F.col("page_url").isNull(), "no_url")
        .when(F.col("links").isNull(), "no_links")
        .otherwise("ok")
    )
    parsed = compute_once(
        parsed,
        page_url=get_field(URL_KEYS, "string"),
        links=get_field(LINKS_KEYS, LINKS_TYPE),
    )
    return parsed.withColumn("status", F.when(is_json(), status)).drop(
        "_typed", "_loose"
    )


def wat_from_html(pages: DataFrame) -> DataFrame:
    """Convert rows with ``url`` and ``html`` into pages, for crawls without link metadata."""
    links = F.transform(
        extract_anchor_hrefs(F.col("html")),
        lambda href: F.struct(F.lit(ANCHOR_PATH).alias("path"), href.alias("url")),
    )
    return (
        compute_once(pages, links=links)
        .withColumnRenamed("url", "page_url")
        .drop("html")
    )


def explode_links(pages: DataFrame) -> DataFrame:
    """Return one row per link entry, with a zero-based ``pos``, ``path``, ``href`` and ``is_anchor``."""
    path = F.col("_link.path")
    href = F.col("_link.url")
    return (
        pages.select("*", F.posexplode("links").alias("pos", "_link"))
        .withColumns({"path": path, "href": href, "is_anchor": is_anchor(path, href)})
        .drop("links", "_link")
    )


def filter_anchor_links(links: DataFrame) -> DataFrame:
    """Keep only the anchor rows from :func:`explode_links`."""
    return links.filter("is_anchor")
