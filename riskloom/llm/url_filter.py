"""Rule-based URL filtering that falls back to host reputation when no rule matches.

Reputation is an empirical Bayes estimate of a host's share of bad pages. Counts are rolled up from host
to registered domain to public suffix, and discounted at each level so that a high-volume host cannot
dominate its domain. Beta priors then propagate back down: each node's prior comes from its parent,
excluding the node's own contribution. Estimates for hosts with few labelled pages therefore shrink
towards their siblings, while hosts with many are scored mostly on their own data.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.barrier import evaluate_once
from riskloom.llm.documents import ascii_lower
from riskloom.llm.quality_rules import compute_quality_signals
from riskloom.sources.scratch import materialize

# Common multi-label public suffixes. Pass the full Public Suffix List for a production crawl.
COMMON_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)
# Bounds on the intraclass correlation of a node's pages. The prior's pseudo-count is 1 / correlation - 1.
_MIN_CORRELATION, _MAX_CORRELATION = 0.001, 0.5
# A prior weaker than uniform assumes hosts are all bad or all good, and would block a host after one or two pages.
_MIN_PRIOR_PAGES = 2.0
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bad_share_bound``.

    The longest matching rule applies, and block rules take precedence on ties. If no rule matches, a
    page is blocked when its host's share of bad pages exceeds ``max_bad_share`` with a posterior
    probability of at least ``confidence``. ``labels`` has a ``url`` and a boolean ``bad`` for each labelled
    page; all rows are counted except those with a null label or no host. Without labels, only rules can
    block. A null URL, or one without ``://``, has an empty host and path, has no reputation and is allowed.
    """
    urls = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    reputation = compute_host_reputation(urls, labels, confidence, suffixes)
    reputation_verdict = F.when(
        F.col("bad_share_bound") > max_bad_share, "block"
    ).otherwise("allow")
    return (
        urls.withColumn("fit", _longest_matching_rule(rules))
        .join(materialize(reputation), "host", "left")
        .withColumns(
            {
                "rule": F.col("fit.name"),
                "verdict": F.coalesce("fit.verdict", reputation_verdict),
            }
        )
        .select(
            "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_bound"
        )
    )


def label_pages_by_content(
    pages: DataFrame, max_symbols_per_word: float = 0.1
) -> DataFrame:
    """Derive heuristic labels (``url``, ``bad``) for an unlabelled crawl.

    A page is bad if its visible text fails the base quality checks or exceeds ``max_symbols_per_word``.
    Pages with null ``html`` are skipped.
    """
    visible_text = evaluate_once(F.regexp_replace("html", _MARKUP_PATTERN, " ")).alias(
        "text"
    )
    texts = pages.filter(F.isnotnull("html")).select(
        F.col("page_id").alias("doc_id"), "url", visible_text
    )
    is_bad = F.col("base_failed") | (
        F.col("n_symbols") > max_symbols_per_word * F.col("n_words")
    )
    return compute_quality_signals(texts, F.col("url")).select(
        "url", evaluate_once(is_bad).alias("bad")
    )


def url_host(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    ):
        is_match = dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(
            rule.path
        )
        rule_matches.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
                ),
            )
        )
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def compute_host_reputation(
    hosts: DataFrame,
    labels: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Return the posterior mean ``bad_share`` and its lower bound for each non-empty ``host`` in either input."""
    is_bad = F.col("bad").cast("boolean")
    labelled_hosts = labels.select(
        url_host(F.col("url")).alias("host"), is_bad.alias("bad")
    )
    all_hosts = labelled_hosts.unionByName(
        hosts.select("host"), allowMissingColumns=True
    ).filter(F.col("host") != "")
    counts = all_hosts.groupBy("host").agg(
        F.count_if(is_bad).alias("bad"), F.count_if(~is_bad).alias("good")
    )
    posteriors = _compute_posteriors(
        _with_suffix_and_domain(counts, suffixes), ["suffix", "domain", "host"]
    )

    mean, concentration = _beta_mean_and_concentration(F.col("alpha"), F.col("beta"))
    # Use the tighter of Cantelli's inequality and the beta distribution's sub-Gaussian tail bound
    # (Marchal and Arbel, 2017). Neither relies on an approximation.
    tail_factor = F.least(
        mean * (1 - mean) * confidence / (1 - confidence),
        F.lit(-math.log(1 - confidence) / 2),
    )
    lower_bound = F.greatest(
        mean - F.sqrt(tail_factor / (concentration + 1)), F.lit(0.0)
    )
    return posteriors.select(
        "host", mean.alias("bad_share"), lower_bound.alias("bad_share_bound")
    )


def _with_suffix_and_domain(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the public ``suffix`` and registered ``domain``, ignoring userinfo and port. An IP address is its own domain."""
    hostname = F.col("name")
    candidate_suffixes = F.col("tails")
    normalized_hosts = hosts.withColumn(
        "name", F.regexp_replace("host", r"^.*@|\.?(:\d*)?\z", "")
    )
    max_domain_labels = 2 + max((suffix.count(".") for suffix in suffixes), default=0)
    candidates_expr = F.array_distinct(
        F.array(
            *(
                F.substring_index(hostname, ".", -n)
                for n in range(1, max_domain_labels + 1)
            )
        )
    )
    match_indices = F.transform(
        candidate_suffixes,
        lambda candidate, i: F.when(candidate.isin(*suffixes), i).otherwise(0),
    )
    is_ip_address = hostname.rlike(r"^([\d.]+|\[.*\])\z")
    suffix = F.when(is_ip_address, "").otherwise(
        F.get(candidate_suffixes, F.array_max(match_indices))
    )
    domain = F.coalesce(
        F.when(
            ~is_ip_address, F.get(candidate_suffixes, F.array_max(match_indices) + 1)
        ),
        hostname,
    )
    return normalized_hosts.withColumn("tails", candidates_expr).select(
        *hosts.columns, suffix.alias("suffix"), domain.alias("domain")
    )


def _beta_mean_and_concentration(alpha: Column, beta: Column) -> tuple[Column, Column]:
    return alpha / (alpha + beta), alpha + beta


def _compute_posteriors(nodes: DataFrame, hierarchy_keys: list[str]) -> DataFrame:
    """Compute the posterior ``alpha`` and ``beta`` of the hierarchy's leaves from their ``bad`` and ``good`` counts."""
    nodes = materialize(nodes)
    parent_keys = hierarchy_keys[:-1]
    n_bad = F.col("bad").cast("double")
    n_good = F.col("good").cast("double")
    correlation = _estimate_intraclass_correlation(nodes, parent_keys)
    # Pages within a node are correlated, so n pages give the parent an effective sample size of n / (1 + (n - 1) r).
    design_effect = F.greatest(1 + (n_bad + n_good - 1) * correlation, F.lit(1))
    parent_counts = nodes.groupBy(*parent_keys).agg(
        F.sum(n_bad / design_effect).alias("bad"),
        F.sum(n_good / design_effect).alias("good"),
    )
    if parent_keys:
        nodes = nodes.join(
            materialize(_compute_posteriors(parent_counts, parent_keys)), parent_keys
        )
    else:
        # At the root, pool all suffixes under a uniform prior.
        alpha, beta = (F.lit(1.0 + (total or 0)) for total in parent_counts.first())
        nodes = nodes.withColumns({"alpha": alpha, "beta": beta})

    # Subtract each node's own contribution from its prior to avoid double counting.
    mean, concentration = _beta_mean_and_concentration(
        F.col("alpha") - n_bad / design_effect, F.col("beta") - n_good / design_effect
    )
    prior_pages = F.greatest(
        1 / (correlation + (1 - correlation) / (concentration + 1)) - 1,
        F.lit(_MIN_PRIOR_PAGES),
    )
    alpha = prior_pages * mean + n_bad
    beta = prior_pages * (1 - mean) + n_good
    return nodes.select(*hierarchy_keys, alpha.alias("alpha"), beta.alias("beta"))


def _estimate_intraclass_correlation(nodes: DataFrame, parent_keys: list[str]) -> float:
    """Estimate the beta-binomial correlation (the between-sibling share of variance) by the method of moments."""
    n_pages = F.col("bad") + F.col("good")
    bad_share = F.col("bad") / n_pages
    sampling_variance = bad_share * (1 - bad_share) / (n_pages - 1)
    variance_components = (
        nodes.filter(n_pages >= 2)
        .groupBy(*parent_keys)
        .agg(
            (
                (F.count("*") - 1) * (F.var_samp(bad_share) - F.avg(sampling_variance))
            ).alias("across"),
            ((F.count("*") - 1) * F.avg(n_pages * sampling_variance)).alias("within"),
        )
    )
    [estimate] = variance_components.agg(
        F.try_divide(F.sum("across"), F.sum("across") + F.sum("within"))
    ).first()
    return (
        _MAX_CORRELATION
        if estimate is None
        else min(max(estimate, _MIN_CORRELATION), _MAX_CORRELATION)
    )
