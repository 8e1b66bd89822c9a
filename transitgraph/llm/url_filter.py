"""Allow or block URLs by rule, falling back to logistic regression on hashed character n-grams.

Everything runs in the JVM. Inference is a single projection, with the fixed-size weight vector embedded as a literal.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitgraph.sources.scratch import materialize_and_measure

ALLOW, BLOCK = "allow", "block"
_NGRAM_CHARS = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching the ``path`` prefix on a lowercase ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per hash bucket, over L2-normalized binary feature vectors."""

    weights: tuple[float, ...]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        # Matches the buckets that HashingTF assigns to LongType terms.
        buckets = F.transform(
            _hashed_ngrams(host, path),
            lambda ngram: F.pmod(F.hash(ngram), F.lit(len(self.weights))),
        )
        margin = F.aggregate(
            F.array_distinct(buckets),
            F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("terms")),
            lambda acc, bucket: F.struct(
                (acc.total + weights[bucket]).alias("total"),
                (acc.terms + 1).alias("terms"),
            ),
            lambda acc: acc.total / F.sqrt(F.greatest(acc.terms, F.lit(1))),
        )
        return 1 / (1 + F.exp(-margin - self.intercept))


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if the URL is null or has no ``://``."""
    text = F.coalesce(url.cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(text, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _hashed_ngrams(host: Column, path: Column) -> Column:
    """Hash the character n-grams of host and path, once in the component's namespace and once in a shared one.

    A word seen only in hosts during training thus also counts in a path, unless the labels show it is benign there.
    """

    def hash_ngrams(namespace: str, text: Column, ngram_size: int) -> Column:
        ngrams = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{ngram_size}}}))"), 1)
        return F.transform(ngrams, lambda ngram: F.xxhash64(F.lit(namespace), ngram))

    parts = {
        "host": F.concat(F.lit("."), F.translate(host, "-_", ".."), F.lit(".")),
        "path": F.lower(path),
    }
    parts["any"] = F.translate(F.concat(*parts.values(), F.lit(".")), "-_/", "...")
    return F.concat(
        *[
            hash_ngrams(namespace, text, size)
            for namespace, text in parts.items()
            for size in _NGRAM_CHARS
        ]
    )


def train_url_model(
    labelled_df: DataFrame,
    max_rows: int = 50_000,
    num_buckets: int = 1 << 16,
    reg_param: float = 1e-4,
) -> UrlModel:
    """Fit the model to at most ``max_rows`` distinct rows of ``url`` and boolean ``blocked``, sampled by hash.

    Rows containing a null are ignored. Unless both classes are present, the model scores every URL with the smoothed
    fraction of blocked URLs, which is 0.5 for empty input.
    """
    train_df = (
        labelled_df.select("url", F.col("blocked").cast("double").alias("label"))
        .dropna()
        .distinct()
    )
    train_df = train_df.orderBy(F.xxhash64("url"), "label").limit(max_rows)
    train_df = train_df.select(
        "label", _hashed_ngrams(*parse_host_and_path(F.col("url"))).alias("ngrams")
    )
    train_df, num_rows, num_blocked = materialize_and_measure(
        train_df, "count(*)", "count_if(label = 1)"
    )
    if num_blocked in (0, num_rows):
        return UrlModel(
            (0.0,), math.log((num_blocked + 1) / (num_rows - num_blocked + 1))
        )
    train_df = HashingTF(
        inputCol="ngrams", outputCol="marks", numFeatures=num_buckets, binary=True
    ).transform(train_df)
    train_df = Normalizer(inputCol="marks", outputCol="features").transform(train_df)
    model = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=40, tol=1e-4
    ).fit(train_df)
    return UrlModel(
        tuple(round(weight, 6) for weight in model.coefficients.toArray().tolist()),
        model.intercept,
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's ``url``, adding the ``host``, ``path``, ``rule``, ``verdict`` and ``score`` columns.

    The longest matching rule applies, with ties broken by list order. If none matches, ``rule`` is null and the URL is
    blocked when its score, the model's probability, exceeds ``threshold``. A null URL is treated as empty.
    Duplicate rows are preserved.
    """
    pages = pages.withColumns(
        dict(zip(("host", "path"), parse_host_and_path(F.col("url"))))
    )
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    names = [F.when(rule.fits(host, path), rule.name) for rule in sorted_rules]
    verdicts = [F.when(rule.fits(host, path), rule.verdict) for rule in sorted_rules]
    model_verdict = F.when(F.col("score") > threshold, BLOCK).otherwise(ALLOW)
    return pages.withColumn("score", model.block_probability(host, path)).withColumns(
        {
            "rule": F.coalesce(*names, F.lit(None).cast("string")),
            "verdict": F.coalesce(*verdicts, model_verdict),
        }
    )
