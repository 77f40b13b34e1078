"""Allow or block URLs by host and path rules, falling back to character n-gram models.

URLs that match a rule are used to train one model of allowed URLs and one of blocked URLs. A
fraction is held out to calibrate the models' likelihood ratio as a probability. Everything is a
DataFrame expression, and each distinct URL is counted and scored once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.errors import InputError
from claimrisk.functions.vectors import sigmoid
from claimrisk.llm.corpus import packed, unpacked
from claimrisk.llm.markov import compute_log_likelihood_ratios
from claimrisk.operators.joins import BROADCAST_BYTES, broadcast_if_small
from claimrisk.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Keeps the calibration finite when the ratios are constant within each verdict.
_MIN_VARIANCE = 1e-4


def _url_or_empty() -> Column:
    return F.coalesce("url", F.lit(""))


def _url_key() -> Column:
    """Hash the URL to a 128-bit join key, so per-character rows need not carry the full URL."""
    return F.unhex(F.substring(F.sha2(_url_or_empty(), 256), 1, 32))


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def host() -> Column:
    """Extract the host from ``url``, lowercasing ASCII letters only.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end of the string.
    """
    return _ascii_lower(F.regexp_extract(_url_or_empty(), _HOST_AND_PATH, 1))


def path() -> Column:
    """Extract the path, from the end of the ``host`` to a ``?``, ``#`` or the end of ``url``."""
    return F.regexp_extract(_url_or_empty(), _HOST_AND_PATH, 2)


def _match_rules(urls: DataFrame, rules: DataFrame, broadcast_bytes: int) -> DataFrame:
    """Add the longest matching ``rule`` and its ``blocks`` flag to deduplicated URLs."""
    rules = rules.filter("host IS NOT NULL").select(
        _ascii_lower("host").alias("domain"),
        F.expr("coalesce(path, '') AS prefix"),
        "verdict",
    )
    max_depth, all_verdicts_valid = rules.agg(
        F.max(F.size(F.split("domain", r"\."))),
        F.bool_and(F.coalesce(F.col("verdict").isin(ALLOW, BLOCK), F.lit(False))),
    ).first()
    if all_verdicts_valid is False:
        raise InputError(f"the verdict of a rule must be {ALLOW!r} or {BLOCK!r}")
    suffixes = (
        F.substring_index("host", ".", -depth)
        for depth in range(1, (max_depth or 1) + 1)
    )
    url_domains = urls.select(
        "key", host().alias("host"), path().alias("path")
    ).withColumn("domain", F.explode(F.array_distinct(F.array(*suffixes))))
    longest_match = F.expr(
        """max(struct(length(domain || prefix) AS size, length(domain) AS host_size,
                      domain || prefix AS rule, int(verdict = 'block') AS blocks)) AS best"""
    )
    candidates = url_domains.join(broadcast_if_small(rules, broadcast_bytes), "domain")
    matches = (
        candidates.filter(F.startswith("path", "prefix"))
        .groupBy("key")
        .agg(longest_match)
    )
    return urls.join(matches.select("key", "best.rule", "best.blocks"), "key", "left")


def _log_odds(holdout_df: DataFrame) -> Column:
    """Calibrate ``ratio`` to the log-odds of blocking, using two Gaussians with pooled variance.

    Priors are equal because the block rate of rule-matched URLs says nothing about unmatched ones.
    Falls back to the raw ratio if the holdout set lacks either verdict or contradicts the models.
    """
    moments = holdout_df.groupBy("blocks").agg(
        F.count("*"), F.avg("ratio"), F.var_pop("ratio")
    )
    match sorted(moments.collect()):
        case [
            (_, num_allowed, allow_mean, allow_var),
            (_, num_blocked, block_mean, block_var),
        ] if (
            allow_mean < block_mean
        ):
            pooled_var = (num_allowed * allow_var + num_blocked * block_var) / (
                num_allowed + num_blocked
            )
            slope = (block_mean - allow_mean) / max(pooled_var, _MIN_VARIANCE)
            return slope * (F.col("ratio") - (allow_mean + block_mean) / 2)
    return F.col("ratio")


@dataclass(frozen=True)
class UrlFilter:
    """Blocks a URL with no matching rule if its block probability exceeds ``threshold``.

    The models use ``order`` characters of context. One in ``folds`` rule-matched URLs, selected by
    CRC-32, is held out for calibration. Tables larger than ``broadcast_bytes`` use a shuffle join.
    """

    order: int = 4
    folds: int = 5
    threshold: float = 0.5
    broadcast_bytes: int = BROADCAST_BYTES

    def __post_init__(self) -> None:
        if self.order < 0 or self.folds < 2:
            raise InputError("order must be at least 0 and folds at least 2")

    def _verdicts(self, pages: DataFrame, rules: DataFrame) -> DataFrame:
        urls = (
            pages.select(_url_or_empty().alias("url"))
            .distinct()
            .withColumn("key", _url_key())
        )
        is_training = F.crc32("url") % self.folds != 0
        labelled_df = _match_rules(urls, rules, self.broadcast_bytes).select(
            *(
                "key",
                "rule",
                "blocks",
                F.when(is_training, F.col("blocks")).alias("label"),
            ),
            _ascii_lower("url").alias("text"),
        )
        ratios = compute_log_likelihood_ratios(
            materialize(labelled_df, "urls"), self.order, self.broadcast_bytes
        )
        ratios = materialize(ratios, "url-ratios")
        score = F.lit(0.0)
        if ratios.agg(F.min("label") < F.max("label")).first()[0]:
            score = sigmoid(
                _log_odds(ratios.filter("blocks IS NOT NULL AND label IS NULL"))
            )
        is_blocked = F.coalesce(F.col("blocks") == 1, score > self.threshold)
        verdict = F.when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict")
        verdicts_df = ratios.select(
            "key", "rule", verdict, "ratio", score.alias("score")
        )
        return broadcast_if_small(verdicts_df, self.broadcast_bytes)

    def judge(self, pages: DataFrame, rules: DataFrame) -> DataFrame:
        """Add each ``url``'s ``host``, ``path``, ``rule``, ``verdict``, ``ratio`` and ``score``.

        ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host or
        any subdomain whose path starts with the rule's path. The longest rule takes precedence,
        with ties broken by longer host, then block over allow. A rule with a null host is ignored,
        and one with a null path matches every path.

        If no rule matches, ``rule`` is null and the verdict is based on ``score``, the calibrated
        ``ratio``. All scores are 0 unless the training URLs include both verdicts. A URL that is
        null or has no ``://`` gets an empty host and path, but is still scored on its characters.
        """
        packed_df = packed(pages, key=_url_key(), host=host(), path=path())
        output_cols = ("host", "path", "rule", "verdict", "ratio", "score")
        joined_df = packed_df.join(self._verdicts(pages, rules), "key")
        return unpacked(joined_df, **{name: F.col(name) for name in output_cols})

    def drop_blocked(self, pages: DataFrame, rules: DataFrame) -> DataFrame:
        """Return the rows that ``judge`` allows, with their columns unchanged."""
        joined_df = packed(pages, key=_url_key()).join(
            self._verdicts(pages, rules), "key"
        )
        return unpacked(joined_df.filter(F.col("verdict") == ALLOW))
