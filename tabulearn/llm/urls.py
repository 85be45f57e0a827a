"""URL filtering: explicit rules first, then logistic regression on hashed character n-grams."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulearn.llm.batches import apply_arrow_udf
from tabulearn.llm.linear import (
    LinearModel,
    SparseRows,
    fit_logistic,
    hashed_ngrams,
    sigmoid,
)

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
HASH_BITS = 18
MAX_LABELLED = 20_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host_and_path(url: str) -> tuple[Column, Column]:
    """Extract the host and path that follow a URL's first ``://``.

    The host ends at ``/``, ``?`` or ``#``, and the path at ``?`` or ``#``. ASCII letters are
    lower-cased in the host only. Both are empty if the URL is null or has no ``://``.
    """
    url_text = F.coalesce(F.col(url).cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url_text, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fit_url_model(
    labelled_df: DataFrame,
    url: str = "url",
    label: str = "blocked",
    max_labelled: int = MAX_LABELLED,
    penalty: float = 0.05,
) -> LinearModel:
    """Fit a URL blocking model on at most ``max_labelled`` examples, sampled by hash.

    A label of 1 or true means block. Rows are dropped if the URL is null, or if the label is null
    or cannot be cast to boolean. The rest are deduplicated on host, path and label. With no
    examples, the model predicts probability 0.5 for every URL.
    """
    host, path = _add_boundary_markers(*extract_host_and_path(url))
    is_blocked = F.col(label).try_cast("boolean")
    sample = (
        labelled_df.filter(F.col(url).isNotNull() & is_blocked.isNotNull())
        .select(host.alias("host"), path.alias("path"), is_blocked.alias("label"))
        .distinct()
        .orderBy(F.xxhash64("host", "path", "label"))
        .limit(max_labelled)
        .toArrow()
    )
    features = _build_hashed_features(
        sample["host"].combine_chunks(), sample["path"].combine_chunks()
    )
    return fit_logistic(features, sample["label"].to_numpy().astype(float), penalty)


def classify_urls(
    pages: DataFrame,
    model: LinearModel,
    rules: Sequence[Rule] = (),
    url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict``, without a shuffle.

    The matching rule with the longest name takes precedence; ties go to the first one listed. If
    none matches, ``rule`` is null and the URL is blocked if its probability exceeds ``threshold``.
    A null or malformed URL has an empty host and path, and is classified by the model. URLs are
    never truncated. Duplicate rows and other columns are preserved, but existing columns with the
    five output names are overwritten. Empty input produces empty output.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict must be {ALLOW!r} or {BLOCK!r}.")
    broadcast_model = pages.sparkSession.sparkContext.broadcast(
        (model.weights, model.intercept)
    )

    def init_scorer():
        local_model = LinearModel(*broadcast_model.value)
        return lambda paths, hosts: pa.array(
            sigmoid(local_model.log_odds(_build_hashed_features(hosts, paths)))
        )

    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    matched_rule = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    probability = apply_arrow_udf(
        init_scorer, pa.float64(), *reversed(_add_boundary_markers(host, path))
    )
    return (
        pages.withColumns(
            dict(zip(("host", "path"), extract_host_and_path(url), strict=True))
        )
        .withColumns({"rule": matched_rule["name"], "block_probability": probability})
        .withColumn("verdict", F.coalesce(matched_rule["verdict"], model_verdict))
    )


def _add_boundary_markers(host: Column, path: Column) -> tuple[Column, Column]:
    """Wrap host and path in ``#``, which neither can contain, so n-grams capture boundaries."""
    return tuple(
        F.concat(F.lit("#"), part, F.lit("#")).cast("binary") for part in (host, path)
    )


def _build_hashed_features(hosts: pa.Array, paths: pa.Array) -> SparseRows:
    """Hash host and path n-grams separately, L2-normalising each part to remove length bias."""
    entries = []
    for seed, part in enumerate((hosts, paths)):
        ngrams = [hashed_ngrams(part, size, HASH_BITS, seed) for size in NGRAM_SIZES]
        flat_indices, counts = np.unique(
            np.concatenate([rows << HASH_BITS | hashes for rows, hashes in ngrams]),
            return_counts=True,
        )
        rows = flat_indices >> HASH_BITS
        values = counts / np.sqrt(np.bincount(rows, counts**2))[rows]
        entries.append((rows, flat_indices & (1 << HASH_BITS) - 1, values))
    rows, columns, values = (
        np.concatenate(parts) for parts in zip(*entries, strict=True)
    )
    return SparseRows(rows, columns, values, (len(hosts), 1 << HASH_BITS))
