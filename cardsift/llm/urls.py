"""URL filtering with allow and block rules on host and path, implemented as a sort-merge range join.

Reversing the labels turns ``www.example.com`` into ``com.example.www.``, so a host and all its
subdomains form one key interval, and the intervals of different hosts are either nested or disjoint. URLs
and rules are sorted together and matched in a single pass that keeps a stack of the enclosing hosts.

Neither side is broadcast. Range partition boundaries are sampled from the URLs and salted so that a skewed
host can span partitions. Each rule is replicated only to the partitions that its interval overlaps.
"""

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    translate,
    xxhash64,
)

from cardsift.llm.corpus import get_shuffle_partitions
from cardsift.operators.segments import count_below

ALLOW, BLOCK = "allow", "block"

_SAMPLES_PER_RANGE = 32


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` per row of ``pages`` (``page_id``, ``url``).

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest rule (host plus path) takes precedence; ties go to the longer host, then to the
    blocking rule. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Rows with null or duplicate ids are classified
    like any other. Rules without a host or verdict are ignored; a rule without a path matches all paths.
    """
    host, path = host_and_path(col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumns(
        {"key": _reversed_host_key("."), "salt": xxhash64("page_id", "path")}
    )
    rules = rules.filter((col("host") != "") & col("verdict").isNotNull()).select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )

    salted_keys = urls.select("key", "salt")
    boundaries = _sample_range_boundaries(salted_keys, get_shuffle_partitions(pages))

    def get_range_id(key: Column, salt: Column) -> Column:
        return (
            count_below(
                struct(key.alias("key"), salt.alias("salt")),
                boundaries,
                salted_keys.schema,
            )
            if boundaries
            else lit(0)
        )

    # "/" follows "." in code point order, so the key ending in "/" is an exclusive upper bound for all subdomains.
    min_salt = lit(-(2**63))
    rule_ranges = sequence(
        get_range_id(_reversed_host_key("."), min_salt),
        get_range_id(_reversed_host_key("/"), min_salt),
    )
    merged = (
        urls.withColumn("range", get_range_id(col("key"), col("salt")))
        .unionByName(
            rules.withColumn("key", _reversed_host_key(".")).withColumn(
                "range", explode(rule_ranges)
            ),
            True,
        )
        .repartitionById(len(boundaries) + 1, "range")
        .sortWithinPartitions("key", col("verdict").isNull())
    )
    output_template = urls.selectExpr(
        "page_id", "host", "path", "string(NULL) AS rule", "string(NULL) AS verdict"
    )
    return merged.select("page_id", "host", "path", "key", "verdict").mapInArrow(
        _make_rule_matcher(default), output_template.schema
    )


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host (from the first ``://`` up to ``/``, ``?`` or ``#``) and the path after it."""
    host, path = (
        coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_key(suffix: str) -> Column:
    return concat(array_join(reverse(split("host", r"\.")), "."), lit(suffix))


def _sample_range_boundaries(salted_keys: DataFrame, n_ranges: int) -> list[tuple]:
    """Sample boundaries that partition the URLs roughly evenly. The number of ranges bounds the sample size."""
    fraction = min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(salted_keys.count(), 1))
    sample = sorted(map(tuple, salted_keys.sample(fraction, seed=0).collect()))
    return sorted(set(sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]))


class _HostRules:
    """Rules for a single host, indexed by path prefix."""

    def __init__(self, key: str, host: str):
        self.key, self.host = key, host
        self._verdicts: dict[str, str] = {}
        self._lengths: set[int] = set()

    def add(self, path: str, verdict: str) -> None:
        if self._verdicts.get(path) != BLOCK:
            self._verdicts[path] = verdict
        self._lengths.add(len(path))

    def fitting(self, path: str) -> list[tuple[str, str]]:
        prefixes = (path[:length] for length in self._lengths)
        return [
            (self.host + prefix, self._verdicts[prefix])
            for prefix in prefixes
            if prefix in self._verdicts
        ]


def _make_rule_matcher(default: str):
    def match_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[_HostRules] = []
        for batch in batches:
            rules, verdicts = [], []
            columns = (
                batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
            )
            for key, host, path, verdict in zip(*columns):
                while stack and not key.startswith(stack[-1].key):
                    stack.pop()
                if verdict is None:
                    matches = (
                        match
                        for host_rules in reversed(stack)
                        for match in host_rules.fitting(path)
                    )
                    rule, verdict = max(
                        matches,
                        key=lambda match: len(match[0]),
                        default=(None, default),
                    )
                    rules.append(rule)
                    verdicts.append(verdict)
                    continue
                if not stack or stack[-1].key != key:
                    stack.append(_HostRules(key, host))
                stack[-1].add(path, verdict)
            urls = batch.filter(batch["verdict"].is_null()).select(
                ["page_id", "host", "path"]
            )
            string_type = batch["host"].type
            yield urls.append_column(
                "rule", pa.array(rules, string_type)
            ).append_column("verdict", pa.array(verdicts, string_type))

    return match_rules
