"""Allow or block pages based on their URL and its redirect aliases, using only Spark SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from mailtide.llm import urls
from mailtide.llm.corpus import WorkingTable, read_table
from mailtide.operators.graphs import connected_components
from mailtide.operators.joins import skew_join
from mailtide.operators.shapes import literal_table
from mailtide.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "action string, host string, path string"

# Default rules applied to the pages in a data directory.
STANDARD_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

_URL_KEY = ["host", "path"]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add `host`, `path`, the matched `rule`, `verdict` and `blocked_via` to `pages` (`url`, `html`).

    Each row of `rules` (`action`, `host`, `path`) matches by path prefix on its host and all
    subdomains. The longest match wins, with ties going to allow. Rules containing a null are ignored.

    Canonical links, meta-refresh redirects and the rows of `redirects` (`url`, `target`) group
    addresses into connected components of aliases. A page with no matching rule is blocked if a rule
    blocks one of its aliases and no rule allows any; `blocked_via` then holds the blocking rule. All
    other unmatched pages are allowed, including those whose URL is null or has no `://`, which get
    an empty host and path.
    """
    url, matcher = col("url"), _RuleMatcher(rules)
    table = WorkingTable(
        pages, host=urls.host(url), path=urls.path(url), address=urls.address(url)
    )
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    blocked_aliases = _find_blocked_aliases(materialize(links), matcher)
    with_rules = skew_join(
        matcher.apply(table.rows),
        blocked_aliases,
        "address",
        "left",
        keys_like=table.rows,
    )
    blocked_via = when(col("rule").isNull(), col("alias_rule"))
    verdict = coalesce("action", when(blocked_via.isNotNull(), BLOCK), lit(ALLOW))
    return table.restore(
        with_rules, *_URL_KEY, "rule", verdict=verdict, blocked_via=blocked_via
    )


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return the `url` and absolute `target` of every canonical link and meta-refresh redirect in the pages' HTML."""
    references = pages.select(
        "url", explode(urls.extract_alias_targets(col("html"))).alias("reference")
    )
    return references.select(
        "url", urls.resolve_url(col("url"), col("reference")).alias("target")
    )


class _RuleMatcher:
    """Matches URLs against any number of rules using equi-joins on host suffixes and path prefixes.

    Path prefixes are generated only for the lengths used by the domain's rules, so a page is never
    compared with every rule for its host, however many there are.
    """

    def __init__(self, rules: DataFrame):
        valid_rules = (
            rules.select("action", *_URL_KEY)
            .dropna()
            .filter(col("action").isin(ALLOW, BLOCK))
        )
        normalized_rules = valid_rules.select(
            "action", urls.lower_ascii(col("host")), "path"
        ).toDF("action", "domain", "prefix")
        self._rules = materialize(normalized_rules.distinct())
        self._lengths = self._rules.groupBy("domain").agg(
            collect_set(F.length("prefix")).alias("lengths")
        )
        self._most_labels = (
            self._rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the best matching `rule` and its `action` for each row's `host` and `path`, or nulls if none matches."""
        host_suffixes = array(
            *[
                substring_index("host", ".", -num_labels)
                for num_labels in range(1, self._most_labels + 1)
            ]
        )
        with_domains = df.select(*_URL_KEY).withColumn(
            "domain", explode(array_distinct(host_suffixes))
        )
        prefix_lengths = F.filter("lengths", lambda length: length <= F.length("path"))
        prefix = explode(
            transform(prefix_lengths, lambda length: left("path", length))
        ).alias("prefix")
        with_prefixes = skew_join(with_domains, self._lengths, "domain").select(
            *_URL_KEY, "domain", prefix
        )
        matches = skew_join(with_prefixes, self._rules, ["domain", "prefix"])
        rule = concat("domain", "prefix").alias("rule")
        best_matches = matches.groupBy(*_URL_KEY).agg(
            F.min(struct(-F.length(rule), "action", rule)).alias("best")
        )
        return skew_join(
            df,
            best_matches.select(*_URL_KEY, "best.rule", "best.action"),
            _URL_KEY,
            "left",
        )


def _find_blocked_aliases(links: DataFrame, matcher: _RuleMatcher) -> DataFrame:
    """Return each `address` in a blocked component, with the blocking rule that sorts first as `alias_rule`."""
    edges = links.select(urls.address(col("url")), urls.address(col("target")))
    components = materialize(connected_components(edges).toDF("address", "class"))
    url = col("url")
    distinct_urls = links.select(
        explode(array("url", "target")).alias("url")
    ).distinct()
    parsed_urls = materialize(
        distinct_urls.select(urls.host(url), urls.path(url), urls.address(url)).toDF(
            *_URL_KEY, "address"
        )
    )
    matches = (
        matcher.apply(parsed_urls)
        .dropna()
        .select("address", "action", "rule")
        .distinct()
    )
    # "allow" sorts before "block", so a single allowed alias keeps its component from being blocked.
    component_rules = (
        matches.join(components, "address")
        .groupBy("class")
        .agg(F.min(struct("action", "rule")).alias("first"))
    )
    blocked = component_rules.filter(col("first.action") == BLOCK).select(
        "class", col("first.rule").alias("alias_rule")
    )
    return skew_join(components, blocked, "class").drop("class")


def apply_standard_rules(
    pages: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Apply `STANDARD_RULES` and return the verdict for each `page_id`."""
    verdicts = apply_url_rules(
        pages, literal_table(pages.sparkSession, STANDARD_RULES, RULE_SCHEMA), redirects
    )
    return verdicts.select("page_id", *_URL_KEY, "rule", "verdict", "blocked_via")


def run_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on its URL and the aliases declared in its HTML."""
    return apply_standard_rules(read_table(spark, data_dir, "pages"))
