"""Allow or block pages using URL rules, falling back to the host link graph if no rule matches.

Trust is personalised PageRank from the trusted hosts along links (Gyöngyi, Garcia-Molina and
Pedersen, "Combating web spam with TrustRank", 2004). Distrust propagates from blocked hosts along
reversed links, since a host controls its outbound links but not its inbound ones (Krishnan and Raj,
"Web spam detection with Anti-Trust Rank", 2006).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.skew import join_skewed
from riskframe.storage.scratch import materialize, release_tables

ALLOW, BLOCK = "allow", "block"

_URL = r"://([^/?#]*)([^?#]*)"
# Captures the host of an anchor tag with an absolute HTTP(S) or protocol-relative ("//") href.
_LINK = r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#\s"'<>]+)"""
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlPolicy:
    """URL filter configuration: rules, link graph seeds and the distrust threshold.

    A host is a blocked seed if a word in its name is in ``blocked_words``, or if rules block
    most of its pages. Otherwise it is a trusted seed if rules allow most of them. Each seed starts
    with a rank of 1, regardless of graph size. A host is blocked if it is a blocked seed, or
    if its distrust is at least ``min_distrust`` and exceeds its trust. Ranks propagate until no
    host gains more than ``tolerance`` in an iteration.
    """

    rules: Sequence[Rule] = ()
    blocked_words: Sequence[str] = ()
    min_distrust: float = 0.1
    damping: float = 0.85
    tolerance: float = 0.001

    def __post_init__(self):
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "the damping must be from 0 to below 1, and the tolerance positive"
            )
        if any(rule.verdict not in (ALLOW, BLOCK) for rule in self.rules):
            raise ValueError(f"a rule's verdict is '{ALLOW}' or '{BLOCK}'")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _CAPITALS, _CAPITALS.lower())


def parse_host_and_path(url: Column | str = "url") -> tuple[Column, Column]:
    """Extract the host (ASCII-lowercased) and the path that follow the first ``://``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL, group) for group in (1, 2)
    )
    return _lower_ascii(host), path


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule; block rules win ties."""

    def match_rule(rule: Rule) -> Column:
        is_match = F.concat(F.lit("."), host).endswith(
            f".{rule.host}"
        ) & path.startswith(rule.path)
        return F.when(
            is_match, F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    first_match = F.coalesce(*map(match_rule, sorted_rules), F.lit(None))
    return first_match.cast("struct<name string, verdict string>")


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract the distinct cross-host links (``source``, ``target``) from the pages' ``html``."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), 1))
    return (
        pages.select(
            parse_host_and_path()[0].alias("source"), F.explode(targets).alias("target")
        )
        .withColumn("target", _lower_ascii(F.col("target")))
        .filter("source != '' and source != target")
        .distinct()
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` per ``host`` reachable from ``seeds`` (``host``, ``trusted``).

    In each iteration, a host splits ``damping`` times its latest rank delta among its neighbours.
    Its final rank is the sum of its deltas: personalised PageRank, up to a constant factor.
    """
    forward_edges = links.selectExpr(
        "true as trusted", "source as host", "target as neighbour"
    )
    reverse_edges = links.selectExpr(
        "false as trusted", "target as host", "source as neighbour"
    )
    edges = forward_edges.union(reverse_edges)
    node_keys = ["trusted", "host"]
    weights = edges.groupBy(*node_keys).agg((damping / F.count("*")).alias("share"))
    edges = materialize(join_skewed(edges, weights, node_keys, spread_by="neighbour"))

    rank_deltas = [materialize(seeds.select(*node_keys, F.lit(1.0).alias("rank")))]
    while not rank_deltas[-1].filter(F.col("rank") > tolerance).isEmpty():
        contributions = join_skewed(
            edges, rank_deltas[-1], node_keys, spread_by="neighbour"
        )
        by_neighbour = contributions.groupBy(
            "trusted", F.col("neighbour").alias("host")
        )
        rank_deltas.append(
            materialize(by_neighbour.agg(F.expr("sum(rank * share) as rank")))
        )

    trust_expr = "sum(if(trusted, rank, 0)) as trust"
    distrust_expr = "sum(if(trusted, 0, rank)) as distrust"
    by_host = reduce(DataFrame.unionByName, rank_deltas).groupBy("host")
    ranks = materialize(by_host.agg(F.expr(trust_expr), F.expr(distrust_expr)))
    release_tables(edges, *rank_deltas)
    return ranks


def _find_seed_hosts(
    pages_with_rules: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    def has_majority(verdict: str) -> Column:
        return 2 * F.count_if(F.col("rule.verdict") == verdict) > F.count("*")

    blocklist = F.lit(list(blocked_words)).cast("array<string>")
    has_blocked_word = F.arrays_overlap(F.split("host", "[^a-z0-9]+"), blocklist)
    is_trusted = F.when(has_blocked_word | has_majority(BLOCK), False).when(
        has_majority(ALLOW), True
    )
    return pages_with_rules.groupBy("host").agg(is_trusted.alias("trusted")).dropna()


def classify_pages(pages: DataFrame, policy: UrlPolicy) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, the matching ``rule`` or null, the ``verdict``, and the
    host's ``trust`` and ``distrust``. A rule's verdict takes precedence over the host's, and hosts
    unreachable from any seed are allowed. A URL that is null or has no ``://`` has an empty host
    and path and is allowed. Null HTML yields no links, and links are deduplicated within and
    across pages. Each input row produces one output row, and other columns are ignored.
    """
    host, path = parse_host_and_path()
    pages_with_rules = pages.select(
        "page_id", host.alias("host"), path.alias("path")
    ).withColumn(
        "rule", _longest_matching_rule(policy.rules, F.col("host"), F.col("path"))
    )
    seeds = materialize(_find_seed_hosts(pages_with_rules, policy.blocked_words))
    ranks = propagate_trust(
        materialize(extract_host_links(pages)), seeds, policy.damping, policy.tolerance
    )

    distrust = F.col("distrust")
    is_distrusted = (distrust >= policy.min_distrust) & (distrust > F.col("trust"))
    host_verdict = F.when(~F.col("trusted") | is_distrusted, BLOCK).otherwise(ALLOW)
    hosts = ranks.join(seeds, "host", "left")
    return join_skewed(
        pages_with_rules, hosts, ["host"], "left", spread_by="page_id"
    ).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", host_verdict).alias("verdict"),
        *(
            F.coalesce(rank_col, F.lit(0.0)).alias(rank_col)
            for rank_col in ("trust", "distrust")
        ),
    )
