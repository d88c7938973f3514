"""Classify URLs against allow and block rules, using a Bloom filter cascade instead of a join.

Based on Larisch et al., "CRLite" (2017). Each URL has a few candidate keys, one per rule that could match it, and
the candidate keys of all URLs form the universe. The first filter contains the rule keys. The second contains the
first filter's false positives in the universe, the third the rule keys that pass the second, and so on until no
false positives remain. Membership tests are then exact, but only for keys in the universe.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.llm import bloom
from trackrecord.llm.arrays import group_sums
from trackrecord.llm.batches import (
    Batches,
    to_list_array,
    split_batches,
    map_partitions,
    map_texts,
)
from trackrecord.llm.words import hash_strings
from trackrecord.sources.scratch import materialize, materialize_with_count

VERDICTS = ("allow", "block")

# Maximum rule keys per cascade, which caps each broadcast at about 64 MB. Larger rule sets use multiple cascades.
CASCADE_KEYS = 32_000_000

BITS_PER_KEY = 16


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    keys_per_cascade: int = CASCADE_KEYS,
) -> DataFrame:
    """Classify ``pages`` (``page_id``, ``url``), returning ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path runs
    from there up to ``?`` or ``#``. ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest match wins, with ties going to the
    longer host and then to ``block``. ``rule`` is the winning rule's host and path. If no rule matches, it is null
    and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. A null rule path is treated as empty, and a rule
    without a host or verdict never matches. URL length is unlimited. Null ids and duplicate rows pass through, other
    columns are ignored, and empty input produces an empty result. ``pages`` is scanned more than once and must not
    change between scans.
    """
    rule_keys, num_keys = materialize_with_count(_rule_keys(rules))
    rule_shapes = (
        rule_keys.select("verdict", "labels", "path_length").distinct().collect()
    )
    if (
        unknown := {shape.verdict for shape in rule_shapes}
        .union([default])
        .difference(VERDICTS)
    ):
        raise ValueError(f"A verdict must be one of {VERDICTS}, not {sorted(unknown)}")
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed_urls = pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path")
    )

    with_matches = parsed_urls.withColumn("fitting", F.array().cast("array<string>"))
    num_cascades = -(-num_keys // keys_per_cascade)
    for cascade_id in range(num_cascades):
        keys = F.filter(
            _candidate_keys(rule_shapes),
            lambda key: _cascade_id(key, num_cascades) == cascade_id,
        )
        members = rule_keys.filter(
            _cascade_id(F.col("key"), num_cascades) == cascade_id
        ).select("key")
        levels = build_cascade(members, parsed_urls.select(F.explode(keys)))
        with_matches = materialize(with_matches) if cascade_id else with_matches
        with_matches = with_matches.withColumn(
            "fitting", F.concat("fitting", _filter_listed_keys(pages, levels, keys))
        )

    best_match = F.array_max(F.transform("fitting", _precedence))
    return with_matches.withColumn("best", best_match).select(
        "page_id",
        "host",
        "path",
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def build_cascade(
    listed: DataFrame, universe: DataFrame, bits_per_key: int = BITS_PER_KEY
) -> list[np.ndarray]:
    """Build a cascade separating the distinct ``listed`` keys from the rest of ``universe``. Both have one column."""
    (included, num_keys), excluded, levels = (
        materialize_with_count(listed.toDF("text")),
        universe.toDF("text"),
        [],
    )
    while num_keys:
        levels.append(
            _build_level(
                included, bloom.word_count(num_keys, bits_per_key), len(levels)
            )
        )
        false_positives = (
            _filter_by_level(excluded, levels[-1], len(levels) - 1)
            .distinct()
            .join(included, "text", "left_anti")
        )
        excluded, (included, num_keys) = included, materialize_with_count(
            false_positives
        )
    return levels


def in_cascade(levels: list[np.ndarray], keys: pa.Array) -> np.ndarray:
    """Test each key for membership. A key is a member if it passes an odd number of consecutive levels."""
    is_member = np.zeros(len(keys), bool)
    active_indices = np.arange(len(keys))
    for seed, level in enumerate(levels):
        active_indices = active_indices[
            bloom.contains(level, hash_strings(keys.take(active_indices), seed))
        ]
        is_member[active_indices] = seed % 2 == 0
    return is_member


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _key(verdict: Column, host: Column, path: Column) -> Column:
    return F.concat(verdict, F.lit(" "), host, path)


def _cascade_id(key: Column, num_cascades: int) -> Column:
    return F.pmod(F.hash(key), F.lit(num_cascades))


def _rule_keys(rules: DataFrame) -> DataFrame:
    """Return the distinct ``key``, ``verdict``, ``labels`` and ``path_length`` of the rules that can match a URL."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.filter(
        F.col("verdict").isNotNull()
        & host.rlike("^[^/]+$")
        & ((path == "") | path.startswith("/"))
    )
    return valid_rules.select(
        _key(F.col("verdict"), host, path).alias("key"),
        "verdict",
        (F.regexp_count(host, F.lit(r"\.")) + 1).alias("labels"),
        F.length(path).alias("path_length"),
    ).distinct()


def _candidate_keys(rule_shapes: list[tuple[str, int, int]]) -> Column:
    """Build lookup keys from ``host`` and ``path``, one per rule shape (verdict, host label count, path length)."""
    verdicts, label_counts, path_lengths = (
        F.lit(list(values)) for values in zip(*rule_shapes)
    )

    def build_key(verdict: Column, shape_index: Column) -> Column:
        suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -label_counts[shape_index]
        )
        return _key(verdict, suffix, F.left("path", path_lengths[shape_index]))

    return F.array_distinct(F.transform(verdicts, build_key))


def _precedence(key: Column) -> Column:
    """Parse a key into a struct with its ``rule`` and ``verdict``, ordered so that the winning rule is the maximum."""
    rule = F.substr(key, F.instr(key, " ") + 1)
    return F.struct(
        F.length(rule).alias("length"),
        F.length(F.substring_index(rule, "/", 1)).alias("host_length"),
        F.substring_index(key, " ", 1).alias("verdict"),
        rule.alias("rule"),
    )


def _build_level(keys: DataFrame, num_words: int, seed: int) -> np.ndarray:
    def compute_slots(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        word_indices, masks = bloom.slots(hash_strings(batch["text"], seed), num_words)
        return word_indices, masks.view(np.int64)

    word_masks = (
        map_texts(keys, compute_slots, "place long, mask long")
        .groupBy("place")
        .agg(F.bit_or("mask"))
        .toArrow()
    )
    level = np.zeros(num_words, np.int64)
    level[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return level.view(np.uint64)


def _filter_by_level(keys: DataFrame, level: np.ndarray, seed: int) -> DataFrame:
    level_bc = keys.sparkSession.sparkContext.broadcast(level)

    def filter_partition(batches: Batches) -> Iterator[list[pa.Array]]:
        for batch in split_batches(batches):
            distinct_keys = batch["text"].unique()
            yield [
                distinct_keys.filter(
                    bloom.contains(level_bc.value, hash_strings(distinct_keys, seed))
                )
            ]

    return map_partitions(keys, filter_partition, "text string")


def _filter_listed_keys(
    pages: DataFrame, levels: list[np.ndarray], keys: Column
) -> Column:
    """Filter the ``keys`` array column to the members of the cascade."""
    levels_bc = pages.sparkSession.sparkContext.broadcast(levels)

    @F.arrow_udf("array<string>")
    def probe(key_lists: pa.Array) -> pa.Array:
        encoded = key_lists.flatten().dictionary_encode()
        is_member = in_cascade(levels_bc.value, encoded.dictionary)[
            encoded.indices.to_numpy()
        ]
        return to_list_array(
            key_lists.flatten().filter(is_member),
            group_sums(is_member, key_lists.value_lengths().to_numpy(), np.int64),
        )

    return probe(keys)
