"""Match pages and route edges using an ordered domain list of any length.

Domains match by substring. Short lists are inlined in the query plan. Longer lists are shipped to the tasks and
matched with an Aho-Corasick automaton, whose search time is independent of the list length. Neither needs a
shuffle. A list too large to broadcast stays a DataFrame and is joined to candidate substrings.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Sequence
from itertools import groupby
from typing import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.urls import domain_label
from linkloom.operators.presence import build_bloom_filter
from linkloom.operators.skew import broadcast_rows, salted_join
from linkloom.runtime.scratch import materialize, snapshot, tidy

# Domain names in match order, or a ``(domain, domain_no)`` DataFrame with one row per name.
Domains = Sequence[str] | DataFrame

_MAX_INLINE_DOMAINS = 32


def build_domain_list(names: DataFrame) -> Domains:
    """Collect ``(domain, domain_no)`` rows to an ordered list, or return a DataFrame if too large to broadcast."""
    broadcast_threshold = broadcast_rows(names.sparkSession)
    collected = (
        names.select("domain", "domain_no").limit(broadcast_threshold + 1).toArrow()
    )
    if collected.num_rows <= broadcast_threshold:
        return collected.sort_by("domain_no")["domain"].to_pylist()
    return materialize(
        names.groupBy("domain").agg(F.min("domain_no").alias("domain_no"))
    )


def iter_domain_names(domains: Domains) -> Iterator[str]:
    """Iterate over the distinct domain names in order, fetching a DataFrame one partition at a time."""
    if isinstance(domains, str):
        raise TypeError("domains must be a list of names, not one string")
    if isinstance(domains, DataFrame):
        return (row.domain for row in domains.orderBy("domain_no").toLocalIterator())
    return iter(dict.fromkeys(domains))


def fingerprint_domains(domains: Domains) -> str:
    """Return an order-sensitive SHA-256 digest of the distinct domain names."""
    digest = hashlib.sha256()
    for name in iter_domain_names(domains):
        digest.update(json.dumps(name).encode())
    return digest.hexdigest()


def validate_labels(domains: Domains, full_names: bool = False) -> None:
    """Raise ``ValueError`` unless every domain has a unique label to name its output."""
    if full_names:
        return
    if isinstance(domains, DataFrame):
        dotless_domains = [
            row.domain
            for row in domains.filter(~F.col("domain").contains(".")).take(10)
        ]
        label_counts = domains.groupBy(
            domain_label(F.col("domain")).alias("label")
        ).count()
        duplicate_labels = [
            row.label for row in label_counts.filter("count > 1").take(10)
        ]
    else:
        dotless_domains = [
            domain for domain in iter_domain_names(domains) if "." not in domain
        ]
        duplicate_labels = [
            label
            for label, count in Counter(
                name.partition(".")[0] for name in domains
            ).items()
            if count > 1
        ]
    if dotless_domains:
        raise ValueError(f"domains without a dot have no label: {dotless_domains}")
    if duplicate_labels:
        raise ValueError(f"several domains share a label: {sorted(duplicate_labels)}")


def _match_with_automaton(text: Column, names: list[str]) -> Column:
    @F.arrow_udf("array<string>")
    def match_domains(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for index, name in enumerate(names):
            automaton.add_word(name, index)
        automaton.make_automaton()
        match_all_indices = {names.index("")} if "" in names else set()

        def find_matches(value: str) -> list[str]:
            return [
                names[index]
                for index in sorted(
                    match_all_indices.union(
                        match_index for _, match_index in automaton.iter(value)
                    )
                )
            ]

        for batch in batches:
            yield pa.array(
                [
                    [] if value is None else find_matches(value)
                    for value in batch.to_pylist()
                ],
                pa.list_(pa.utf8()),
            )

    return match_domains(F.make_valid_utf8(text))


def _find_candidate_domains(texts: DataFrame, domains: DataFrame) -> DataFrame:
    """Return ``(text, domain)`` for each listed domain in a ``text``, plus Bloom filter false positives.

    Each domain is keyed by its longest power-of-two-length prefix (``head``). Full-length substrings are
    tested only at offsets that pass the prefix Bloom filter.
    """
    domain = F.col("domain")
    text = F.col("text")
    start = F.col("start")
    domain_count, lengths = domains.agg(
        F.count("*"), F.collect_set(F.length(domain))
    ).first()
    prefix = F.expr("left(domain, shiftleft(1, length(bin(length(domain))) - 1))")
    might_be_prefix, might_be_domain = (
        build_bloom_filter(domains, key, domain_count) for key in (prefix, domain)
    )
    length_groups = groupby(
        sorted(lengths or [1]), lambda length: 1 << length.bit_length() >> 1
    )
    length_buckets = F.array(
        *(
            F.struct(
                F.lit(prefix_length).alias("head"),
                F.lit(list(full_lengths)).alias("wholes"),
            )
            for prefix_length, full_lengths in length_groups
        )
    )
    last_start = F.length(text) - F.col("head") + 1
    return (
        texts.select(text, F.inline(length_buckets))
        .filter(last_start > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .filter(might_be_prefix(F.substr(text, start, "head")))
        .withColumn("whole", F.explode("wholes"))
        .filter(start + F.col("whole") - 1 <= F.length(text))
        .select(text, F.substr(text, start, "whole").alias("domain"))
        .filter(might_be_domain(domain))
    )


@tidy
def _match_with_join(rows: DataFrame, column: str, domains: DataFrame) -> DataFrame:
    rows_snapshot = snapshot(rows)
    candidates = snapshot(
        _find_candidate_domains(
            rows_snapshot.df.select(F.col(column).alias("text")).distinct(), domains
        )
    )
    # The collected set is bounded by the number of substrings in the text.
    sorted_domains = F.sort_array(F.collect_set(F.struct("domain_no", "domain")))
    matches = (
        salted_join(candidates, domains, ["domain"])
        .groupBy("text")
        .agg(sorted_domains)
        .toDF(column, "domains")
    )
    joined = salted_join(rows_snapshot, matches, [column], "left")
    return joined.select(
        *rows.columns, F.coalesce("domains.domain", F.array()).alias("domains")
    )


def with_domains(rows: DataFrame, column: str, domains: Domains) -> DataFrame:
    """Add a ``domains`` column with the distinct listed domains that ``column`` contains, in list order.

    A streaming DataFrame cannot be joined back to itself, so in that case the list is always shipped to the tasks.
    """
    if isinstance(domains, DataFrame) and not rows.isStreaming:
        return _match_with_join(rows, column, domains)
    names = list(iter_domain_names(domains))
    text = F.col(column)
    if len(names) > _MAX_INLINE_DOMAINS:
        return rows.withColumn("domains", _match_with_automaton(text, names))
    return rows.withColumn(
        "domains",
        F.filter(F.lit(names).cast("array<string>"), lambda name: text.contains(name)),
    )


def route_by_domain(edges: DataFrame, domains: Domains) -> DataFrame:
    """Explode each edge into one row per ``domain`` that its ``src`` contains, dropping unmatched edges."""
    return with_domains(edges, "src", domains).select(
        F.explode("domains").alias("domain"), *edges.columns
    )


def with_domain_labels(routed: DataFrame, full_names: bool = False) -> DataFrame:
    """Replace ``domain`` with its output ``label``: the part before the first dot, or the full name."""
    label = F.col("domain") if full_names else domain_label(F.col("domain"))
    return routed.withColumn("domain", label).withColumnRenamed("domain", "label")
