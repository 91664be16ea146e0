"""Filter pages with URL allow/block rules and propagate blocks to URL aliases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    size,
    split,
    struct,
    transform,
)

from salesloom.llm import urls
from salesloom.llm.components import connected_components
from salesloom.llm.frames import Store, temp_tables, unwrap_columns, wrap_columns
from salesloom.llm.text import ascii_lower, or_empty
from salesloom.operators.joins import lookup_join
from salesloom.sources.inputs import literal_rows

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for ``filter_urls`` from a small list of (action, host, path) tuples."""
    return literal_rows(
        spark, rules, {"action": "string", "host": "string", "path": "string"}
    )


def extract_page_links(pages: DataFrame, infer_redirects: bool = True) -> DataFrame:
    """Extract canonical links and redirects from each page's ``html`` as ``url``, ``target`` rows.

    With ``infer_redirects``, each page also links to its ``urls.infer_redirect_target``. This
    approximates HTTP redirects the crawl did not record; recorded ones can be unioned in.
    """
    page_url = col("url")
    valid_pages = pages.select(
        urls.normalize_url(col("url")).alias("url"), "html"
    ).dropna(subset="url")
    references = urls.extract_declared_targets(col("html"))
    targets = transform(references, lambda reference: urls.resolve(page_url, reference))
    if infer_redirects:
        targets = array_append(targets, urls.infer_redirect_target(page_url))
    return valid_pages.select("url", explode(targets).alias("target")).filter(
        "url != target"
    )


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add the ``host``, ``path``, matched ``rule`` and ``verdict`` for each page's ``url``.

    ``rules`` has an ``action`` ('allow' or 'block'), a ``host`` and a ``path``, and may be of any
    size. A rule matches its host and all subdomains if its path is a prefix of the URL's path.
    The longest rule takes precedence, and allow wins ties.

    ``links`` holds undirected edges between ``url`` and ``target``. URLs in the same connected
    component are aliases, whether crawled or not. A page with no matching rule is blocked if a
    rule blocks any of its aliases; ``alias_rule`` is the first such rule in sort order. An
    explicit allow is never overridden.

    All input rows are returned, including duplicates. Existing columns are preserved unless an
    added column has the same name. A URL that is null or has no host matches no rule, has no
    aliases and is allowed. Rules without a host or a valid action are ignored, and a null path
    matches every path. URLs are never truncated.
    """
    url = col("url")
    wrapped = wrap_columns(pages, address=urls.normalize_url(url))
    edge_cols = urls.normalize_url(url).alias("one"), urls.normalize_url(
        col("target")
    ).alias("other")
    with temp_tables(pages.sparkSession, "url-filter") as store:
        aliases = connected_components(links.select(*edge_cols), store).toDF(
            "address", "component"
        )
        crawled = wrapped.select("address").dropna().distinct()
        addresses = store(crawled.join(aliases, "address", "full")).rows
        with_rules = store(
            addresses.join(
                _match_best_rules(addresses, rules, store), "address", "left"
            )
        ).rows

        blocked = with_rules.filter(f"action = '{BLOCK}' AND component IS NOT NULL")
        blocked_components = store(
            blocked.groupBy("component").agg(F.min("rule").alias("alias_rule"))
        )
        unmatched_aliases = with_rules.filter("rule IS NULL AND component IS NOT NULL")
        inherited_blocks = lookup_join(
            unmatched_aliases, blocked_components, ["component"], "inner"
        )
        decisions = with_rules.filter("rule IS NOT NULL").unionByName(
            inherited_blocks.withColumn("action", lit(BLOCK)), allowMissingColumns=True
        )
        with_decisions = lookup_join(wrapped, decisions.drop("component"), ["address"])
    return unwrap_columns(
        with_decisions,
        host=urls.extract_host(col("row.url")),
        path=urls.extract_path(col("row.url")),
        rule=col("rule"),
        verdict=coalesce("action", lit(ALLOW)),
        alias_rule=col("alias_rule"),
    )


def _match_best_rules(
    addresses: DataFrame, rules: DataFrame, store: Store
) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``action`` for each address with a match.

    Each path is truncated to the prefix lengths used by its domain's rules and then equi-joined.
    This avoids a Cartesian product for domains with many rules and many pages.
    """
    normalized_rules = rules.select(
        "action",
        ascii_lower(col("host")).alias("domain"),
        or_empty(col("path")).alias("prefix"),
    )
    valid_rules = store(
        normalized_rules.filter(col("action").isin(ALLOW, BLOCK))
        .filter("domain != ''")
        .distinct(),
        F.max(size(split("domain", r"\."))).alias("labels"),
    )
    prefix_lengths = valid_rules.rows.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )

    address = col("address")
    suffixes = urls.domain_suffixes(
        urls.extract_host(address), valid_rules.figures["labels"] or 1
    )
    domains = addresses.select(
        "address",
        urls.extract_path(address).alias("path"),
        explode(suffixes).alias("domain"),
    )
    prefixes = (
        lookup_join(domains, valid_rules.narrowed(prefix_lengths), ["domain"], "inner")
        .selectExpr("address", "domain", "path", "explode(lengths) AS length")
        .filter("length <= length(path)")
        .selectExpr("address", "domain", "left(path, length) AS prefix")
    )
    matches = lookup_join(prefixes, valid_rules, ["domain", "prefix"], "inner")
    rule = concat("domain", "prefix")
    sort_key = struct(
        -length(rule), col("action") != ALLOW, rule.alias("rule"), "action"
    )
    best_matches = matches.groupBy("address").agg(F.min(sort_key).alias("best"))
    return best_matches.select("address", "best.rule", "best.action")
