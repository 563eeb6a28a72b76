"""Extract alias edges (source, target) between crawled URLs that refer to the same page."""

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NON_MARKUP_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|textarea)\b.*?(?:</\1|\z)"
_ALIAS_TAG_PATTERN = r"(?i)<(?:base|link|meta)\s[^<>]*>"
_META_REFRESH_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)
# URL parts that sites commonly ignore or drop on redirect, in removal order: the fragment, the
# www or mobile subdomain, tracking parameters, and a trailing slash or index page.
_URL_STRIP_PATTERNS = (
    r"(?s)#.*",
    r"(?i)(?<=^https?://)(www|m)\.(?=[^/?]*\.)",
    r"(?<=[?&])(utm_\w+|fbclid|gclid)=[^&]*&?",
    r"[?&]\z",
    r"/(index\.html?)?\z",
)


def _resolve_url(base: str, link: str) -> str | None:
    try:
        return urljoin(base, link.strip())
    except ValueError:
        return None


class _AliasTagParser(HTMLParser):
    """Collects the absolute target URLs of canonical links and meta refresh tags."""

    def __init__(self, url: str, tags: str):
        super().__init__()
        self._base, self.targets = url, []
        self.feed(tags)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value for name, value in attrs if value}
        href = attributes.get("href")
        if tag == "base" and href:
            self._base = _resolve_url(self._base, href) or self._base
        elif (
            tag == "link"
            and href
            and "canonical" in attributes.get("rel", "").lower().split()
        ):
            self.targets.append(_resolve_url(self._base, href))
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            if refresh_match := _META_REFRESH_PATTERN.match(
                attributes.get("content", "")
            ):
                self.targets.append(_resolve_url(self._base, refresh_match[1]))


def extract_html_aliases(pages: DataFrame) -> DataFrame:
    """Return edges from each `url` to the canonical link and meta refresh targets in its `html`.

    Tags inside comments and scripts are ignored. Nulls and unparseable targets produce no edge.
    """

    @F.arrow_udf("array<string>")
    def parse_targets(urls: pa.Array, tags: pa.Array) -> pa.Array:
        parsers = map(_AliasTagParser, urls.to_pylist(), tags.to_pylist())
        return pa.array([parser.targets for parser in parsers], pa.list_(pa.string()))

    candidates = pages.filter(
        F.col("url").isNotNull() & F.col("html").rlike("(?i)canonical|refresh")
    )
    tags = F.regexp_extract_all(
        F.regexp_replace("html", _NON_MARKUP_PATTERN, ""), F.lit(_ALIAS_TAG_PATTERN), 0
    )
    targets = parse_targets(
        F.make_valid_utf8("url"), F.make_valid_utf8(F.array_join(tags, ""))
    )
    return candidates.select(
        F.col("url").alias("source"), F.explode(targets).alias("target")
    ).dropna()


def extract_http_redirects(records: DataFrame) -> DataFrame:
    """Return edges from the `url` of each archived 3xx response to its resolved Location header."""

    @F.arrow_udf("string")
    def resolve_locations(urls: pa.Array, locations: pa.Array) -> pa.Array:
        return pa.array(
            map(_resolve_url, urls.to_pylist(), locations.to_pylist()), pa.string()
        )

    redirects = records.filter("http_status BETWEEN 300 AND 399")
    with_location = redirects.selectExpr(
        "url AS source", "http_headers['location'] AS location"
    ).dropna()
    return with_location.select(
        "source", resolve_locations("source", "location").alias("target")
    )


def infer_redirects(pages: DataFrame) -> DataFrame:
    """Return edges from each page's `url` to its normalised form, where the two differ.

    These edges are heuristic, not observed. They are a fallback for crawls without redirect records.
    """
    target = F.col("url")
    for pattern in _URL_STRIP_PATTERNS:
        target = F.regexp_replace(target, pattern, "")
    return (
        pages.select("url", target).toDF("source", "target").filter("source <> target")
    )
