"""Apply allow and block rules to URLs, propagating blocks to every alias of a blocked page.

Redirects and canonical links form an undirected alias graph, which may include URLs that were never
crawled. A URL that matches no rule is blocked if its connected component contains a blocked URL.
An explicit allow takes precedence: that URL is never blocked and blocks do not propagate through
it, so a blocked site cannot get an allowed page's other aliases blocked by pointing at it.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.tables import nest_row, materialize_table, unnest_row
from ordersieve.operators.components import connected_components
from ordersieve.operators.lookup import lookup_join, salted_join
from ordersieve.sources.scratch import temporary_folder

RULES_SCHEMA = "action string, host string, path string"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_HOST_STRIP_PATTERN = r"^.*@|\.?(:(80|443)?)?\z"


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return F.ifnull(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host after the first `://`, up to `/`, `?` or `#`, or ""."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column | str) -> Column:
    """Normalize to HTTPS without userinfo, default port or fragment; null if there is no host."""
    host = F.nullif(
        F.regexp_replace(extract_host(url), _HOST_STRIP_PATTERN, ""), F.lit("")
    )
    path = F.concat(F.lit("/"), F.substr(extract_path(url), F.lit(2)))
    return F.concat(F.lit("https://"), host, path, _extract_url_part(url, 3))


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `allows` flag for each `url` with a match."""
    valid_rules = rules.filter("action IN ('allow', 'block') AND host <> ''").select(
        _ascii_lower("host").alias("domain"),
        F.expr("ifnull(path, '')").alias("prefix"),
        F.expr("action = 'allow'").alias("allows"),
    )
    max_labels = (
        valid_rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    domains = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1))
    )
    parsed_urls = urls.select(
        "url", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    url_domains = parsed_urls.select(
        "url", "path", F.explode(F.array_distinct(domains)).alias("domain")
    )
    domain_matches = lookup_join(
        url_domains, valid_rules, ["domain"], "inner", repeated_keys=True
    )
    rule = F.concat("domain", "prefix")
    longest = F.max(F.struct(F.length(rule), "allows", rule.alias("rule"))).alias(
        "longest"
    )
    best_matches = (
        domain_matches.filter(F.startswith("path", "prefix"))
        .groupBy("url")
        .agg(longest)
    )
    return best_matches.select("url", "longest.rule", "longest.allows")


def _propagate_blocks_to_aliases(
    edges: DataFrame, rule_matches: DataFrame, folder: str
) -> DataFrame:
    """Map each `address` to the smallest blocked URL in its component, if any (`blocked_alias`)."""
    for endpoint in ("node", "other"):
        allowed = rule_matches.filter("allows").select(F.col("url").alias(endpoint))
        edges = salted_join(edges, allowed, [endpoint], "anti")
    components = materialize_table(
        connected_components(materialize_table(edges, folder), folder), folder
    )
    blocked = rule_matches.filter("NOT allows").selectExpr("url AS node")
    blocked_components = (
        components.join(blocked, "node")
        .groupBy("component")
        .agg(F.min("node").alias("cause"))
    )
    propagated_blocks = salted_join(
        components, blocked_components, ["component"], "inner"
    ).select("node", "cause")
    isolated_blocks = blocked.join(components, "node", "anti").select("node", "node")
    return propagated_blocks.union(isolated_blocks).toDF("address", "blocked_alias")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `blocked_alias` for each page's `url`.

    `rules` follows `RULES_SCHEMA`. A rule matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest match takes precedence, and ties resolve to `allow`.
    `aliases` contains (source, target) edges. The verdict is the matching rule's action. If no rule
    matches, it is `block` when there is a `blocked_alias` and `allow` otherwise.

    A URL that is null or has no `://` gets an empty host and path and is allowed. Rules with no host
    or an unknown action are ignored, as are edges with a null endpoint. Cycles and duplicate edges
    are safe, duplicate pages get the same verdict, and any of the three inputs may be empty.
    """
    with temporary_folder(pages.sparkSession, "aliases") as folder:
        endpoints = aliases.select(
            normalize_url("source"), normalize_url("target")
        ).toDF("node", "other")
        edges = materialize_table(endpoints.filter("node <> other").distinct(), folder)
        urls = (
            pages.select("url").distinct().withColumn("address", normalize_url("url"))
        )
        urls = materialize_table(urls, folder)
        url_variants = urls.union(edges).select(
            F.explode(F.array("url", "address")).alias("url")
        )
        rule_matches = materialize_table(
            _match_longest_rules(url_variants, rules), folder
        )
        blocked = _propagate_blocks_to_aliases(edges, rule_matches, folder)
        unmatched_urls = urls.join(rule_matches, "url", "anti")
        blocked_by_alias = salted_join(
            unmatched_urls, blocked, ["address"], "inner", sample_from=urls
        )
        verdicts = materialize_table(
            rule_matches.unionByName(
                blocked_by_alias.drop("address"), allowMissingColumns=True
            )
        )

    return unnest_row(
        salted_join(nest_row(pages, "url"), verdicts, ["url"]),
        host=extract_host("url"),
        path=extract_path("url"),
        rule=F.col("rule"),
        verdict=F.expr("if(ifnull(allows, blocked_alias IS NULL), 'allow', 'block')"),
        blocked_alias=F.col("blocked_alias"),
    )
