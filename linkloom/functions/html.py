"""Extract anchors from HTML with a single regex pass in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching time linear and stack depth constant for pages of any size.
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_REST_OF_TAG = rf"(?:[\s/]++|{_ATTRIBUTE})*+(?:>|\z)"
_NAME_END = r"(?=[\s/>])"
_BEFORE_HREF = rf"(?:[\s/]++|(?!href[\s/>=]){_ATTRIBUTE})*+"

# Also match comments, scripts, styles and other tags so that anchor-like text inside them is skipped.
_MARKUP_PATTERN = "(?is)<(?:{})".format(
    "|".join(
        [
            rf"a{_NAME_END}{_BEFORE_HREF}({_ATTRIBUTE}){_REST_OF_TAG}",
            r"!--.*?(?:-->|\z)",
            rf"(script|style){_NAME_END}{_REST_OF_TAG}.*?(?:</\2{_NAME_END}|\z)",
            rf"[a-z][^\s/>]*+{_REST_OF_TAG}",
        ]
    )
)
_HREF_VALUE_PATTERN = r"""(?is)^href(?:\s*+=\s*+(?:"(.*)"|'(.*)'|(.*)))?\z"""


def extract_anchor_hrefs(html: Column) -> Column:
    """Return the first href of every ``<a>`` tag, verbatim and in document order."""
    attributes = F.array_remove(
        F.regexp_extract_all(html, F.lit(_MARKUP_PATTERN), 1), ""
    )
    return F.transform(
        attributes,
        lambda attribute: F.regexp_replace(attribute, _HREF_VALUE_PATTERN, "$1$2$3"),
    )
