"""URL allow and block rules, propagated to aliases through redirects and canonical links.

Implemented entirely with DataFrame expressions, joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.llm import frames
from daymark.operators.components import connected_components
from daymark.operators.distribution import join_salted, join_skewed

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that only track the visitor, and host prefixes that serve the same site.
_TRACKING_PARAM_PATTERN = r"(?:^|&)(?:utm_[a-z]+|fbclid|gclid)=[^&]*"
_MIRROR_PREFIX_PATTERN = r"^(?:www|m)\.(?=[^.]+\.)"
_LINK_TARGET_PATTERN = r"""\s*=\s*["']?([^"'\s>]+)"""
_CANONICAL_LINK_PATTERN = rf"""(?i)<link\b(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*\shref{_LINK_TARGET_PATTERN}"""
_META_REFRESH_PATTERN = rf"""(?i)<meta\b(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?[;,\s]url{_LINK_TARGET_PATTERN}"""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``.
    """
    return F.translate(_extract_url_part(url, 1), _UPPER, _UPPER.lower())


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, number: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, number), F.lit(""))


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """``action``, ``host`` and ``path`` for rules such as ``("block", "example.org/es/")``."""
    rows = []
    for action, rule in rules:
        host, slash, path = rule.partition("/")
        if action not in (ALLOW, BLOCK) or not host:
            raise ValueError(f"not a rule: {action} {rule}")
        rows.append(F.struct(F.lit(action), F.lit(host), F.lit(slash + path)))
    rule_array = F.array(*rows).cast(
        "array<struct<action: string, host: string, path: string>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(rule_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Label each page (``page_id``, ``url``, ``html``) as allowed or blocked.

    A rule matches its host and all subdomains by path prefix. The longest match takes precedence,
    and allow wins ties. A page with no matching rule inherits from its aliases: the addresses
    connected to it by canonical links, meta refresh tags, ``redirects`` (``url``, ``target``), and
    normalization of ``www.``, ``m.``, a trailing slash and tracking parameters, which sites
    conventionally redirect. It is blocked if a rule blocks any alias, crawled or not, and no rule
    allows one.

    A page whose URL is null or has no host has no rule or alias and is allowed. Rules with a null
    field never match. All rows are kept, including duplicates, and other columns are ignored.
    Returns ``page_id``, ``host``, ``path``, the directly matching ``rule``, the ``verdict``, and
    ``blocked_alias``, the lexicographically smallest address from which a block was inherited.
    """
    url = F.col("url").cast("string")
    html = F.col("html").cast("string")
    head = F.regexp_replace(
        F.substring_index(html, "</head>", 1), r"(?s)<!--.*?(?:-->|\z)", ""
    )
    html_heads = pages.select("page_id", url.alias("url"), head.alias("head"))
    targets = F.array(
        *(
            F.regexp_extract("head", pattern, 1)
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        )
    )
    targets = F.filter(targets, lambda target: target != "").alias("targets")
    pages = frames.settle(
        html_heads.select(
            "page_id", "url", _extract_address(url).alias("node"), targets
        )
    )

    edges = pages.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        edges = edges.union(redirects.select("url", "target"))
    edges = edges.withColumn("target", _resolve_url(F.col("target"), url))
    edges = edges.select(
        _extract_address(url).alias("a"), _extract_address(F.col("target")).alias("b")
    )
    edges = frames.settle(edges).dropna()
    addresses = (
        pages.select("node")
        .union(edges.selectExpr("explode(array(a, b))"))
        .dropna()
        .distinct()
    )
    implicit_edges = addresses.select(
        F.col("node").alias("a"), _normalize_address(F.col("node")).alias("b")
    )
    roots = connected_components(edges.union(implicit_edges))

    nodes = _with_rules(addresses, rules).join(roots, "node", "left")
    nodes = frames.settle(nodes.withColumn("root", F.coalesce("root", "node")))
    components = nodes.filter("action IS NOT NULL").groupBy("root")
    block_status = components.agg(
        F.min("node").alias("alias"), F.every(F.col("action") == BLOCK).alias("all")
    )
    nodes = join_salted(
        nodes, block_status.filter("all"), ["root"], salt_by="node", how="left"
    )
    pages_with_rules = join_salted(
        pages.drop("targets"), nodes, ["node"], salt_by="page_id", how="left"
    )
    inherited_action = F.when(F.col("alias").isNull(), ALLOW).otherwise(BLOCK)
    return pages_with_rules.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "rule",
        F.coalesce("action", inherited_action).alias("verdict"),
        F.when(F.col("action").isNull(), F.col("alias")).alias("blocked_alias"),
    )


def _extract_address(url: Column) -> Column:
    """Return the URL without its scheme and fragment, or null if it has no host."""
    query = F.nullif(_extract_url_part(url, 3), F.lit(""))
    address = F.concat_ws("?", F.concat(extract_host(url), extract_path(url)), query)
    return F.when(_extract_url_part(url, 1) != "", address)


def _normalize_address(address: Column) -> Column:
    url = F.concat(F.lit("://"), address)
    query = F.regexp_replace(
        F.regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAM_PATTERN, ""),
        "^&",
        "",
    )
    host = F.regexp_replace(_extract_url_part(url, 1), _MIRROR_PREFIX_PATTERN, "")
    path = F.regexp_replace(extract_path(url), r"/\z", "")
    return F.concat_ws("?", F.concat(host, path), F.nullif(query, F.lit("")))


def _resolve_url(target: Column, base: Column) -> Column:
    """Resolve a link target against ``base``, the URL of the page that contains it."""
    target = F.replace(target, F.lit("&amp;"), F.lit("&"))
    site_root = F.concat(F.lit("://"), _extract_url_part(base, 1))
    base_dir = F.regexp_replace(extract_path(base), r"/[^/]*\z", "")
    segments = F.split(F.concat(base_dir, F.lit("/"), target), "/")

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    resolved_path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.lit(":"), target))
        .when(target.startswith("/"), F.concat(site_root, target))
        .when(target.startswith("?"), F.concat(site_root, extract_path(base), target))
        .when(target.startswith("#") | (target == ""), base)
        .otherwise(F.concat(site_root, resolved_path))
    )


def _with_rules(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching ``rule`` and its ``action`` for each address.

    The join keys are host suffixes and path prefixes, using only the prefix lengths found in that
    domain's rules. Each address therefore joins only to the rules that match it.
    """
    rules = rules.filter(F.col("action").isin(ALLOW, BLOCK))
    lowercase_host = F.translate("host", _UPPER, _UPPER.lower())
    rules = rules.select(
        lowercase_host.alias("domain"), F.col("path").alias("prefix"), "action"
    ).distinct()
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )

    url = F.concat(F.lit("://"), "node")
    url_parts = nodes.withColumns(
        {"path": extract_path(url), "labels": F.split(_extract_url_part(url, 1), r"\.")}
    )
    host_suffixes = "transform(labels, (_, n) -> array_join(slice(labels, n + 1, size(labels)), '.'))"
    candidates = url_parts.selectExpr(
        "node", "path", f"explode({host_suffixes}) AS domain"
    )
    candidates = join_skewed(
        candidates, prefix_lengths, ["domain"], salt_by="node", how="left"
    )
    path_prefixes = "explode_outer(transform(lengths, n -> left(path, n))) AS prefix"
    candidates = candidates.selectExpr("node", "domain", path_prefixes)
    candidates = join_skewed(
        candidates, rules, ["domain", "prefix"], salt_by="node", how="left"
    )
    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule), F.col("action") == ALLOW, rule.alias("rule"), "action"
    )
    best_match = F.max(F.when(F.col("action").isNotNull(), precedence)).alias("best")
    return (
        candidates.groupBy("node")
        .agg(best_match)
        .select("node", "best.rule", "best.action")
    )
