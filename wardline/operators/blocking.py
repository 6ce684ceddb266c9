"""Generate candidate pairs for record linkage without a full cross join.

Records are paired within *blocks*: sets that agree on the fields of a fixed, selective rule.
Pairing depends only on the two records' values, and no block is dropped for being too large.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from wardline.operators.lookups import with_group_totals
from wardline.operators.sizing import hot_key_hashes, key_hash, materialize

# Blocks are salted into sub-blocks of about this size, and each sub-block pair joins separately.
RECORDS_PER_SUB_BLOCK = 256
# Target number of group members per task when generating and sorting spelling variants.
MEMBERS_PER_TASK = 300_000


class BlockingRule(NamedTuple):
    """Pairs records that agree on the `exact` fields and share a spelling variant of `spelled`.

    If `lacking` is set, that field must also be null in at least one of the two records.
    """

    exact: tuple[str, ...]
    spelled: str | None = None
    lacking: str | None = None


def distinct_letters_sql(expr: str) -> str:
    """Return SQL for a string's set of characters, which ignores transpositions and repeats."""
    return f"array_sort(array_distinct(split({expr}, '')))"


def candidate_pairs(
    records: DataFrame,
    key: str,
    rules: Sequence[BlockingRule],
    part_records: int = RECORDS_PER_SUB_BLOCK,
) -> DataFrame:
    """Return the distinct key pairs (a, b), a < b, of records that share a block under any rule.

    Records that differ only by key are paired with the lowest key among them, which represents
    them in all other pairs. A record missing a required field for every rule is never paired.
    """
    value_cols = [name for name in records.columns if name != key]
    records = materialize(
        with_group_totals(records, value_cols, {"first_key": F.min(key)})
    )
    any_rule_applies = " OR ".join(f"({_rule_applies_sql(rule)})" for rule in rules)
    duplicate_pairs = records.filter(
        f"{key} <> first_key AND ({any_rule_applies})"
    ).select("first_key", key)
    groups = inline(array(*(_blocking_group(rule, i) for i, rule in enumerate(rules))))
    members = records.filter(f"{key} = first_key").select(col(key).alias("key"), groups)
    num_partitions = math.ceil(max(records.count(), 1) * len(rules) / MEMBERS_PER_TASK)
    blocks = materialize(
        _filter_candidate_blocks(members.filter("group IS NOT NULL"), num_partitions)
    )
    return (
        _pairs_within_blocks(blocks, part_records)
        .distinct()
        .unionByName(duplicate_pairs.toDF("a", "b"))
    )


def random_pairs(records: DataFrame, key: str, num_records: int) -> DataFrame:
    """Sample about `num_records` / 2 pseudorandom pairs (a, b) of full records.

    Both sides of the self-join reuse the same exchange, so each record is shuffled only once.
    """
    bucketed = records.select(
        struct("*"), pmod(xxhash64(key), lit(max(num_records, 1)))
    )
    pairs = bucketed.toDF("a", "block").join(
        bucketed.toDF("b", "block").hint("merge"), "block"
    )
    return pairs.filter(f"a.{key} < b.{key}").select("a", "b")


def _rule_applies_sql(rule: BlockingRule) -> str:
    return " AND ".join(
        f"{name} IS NOT NULL" for name in (*rule.exact, rule.spelled) if name
    )


def _blocking_group(rule: BlockingRule, rule_index: int) -> Column:
    """Build a struct with the hash of the exact fields (`group`) and the `text` to fuzzy match.

    `group` is null if the rule does not apply. A pair requires `seeks` on at least one side.
    """
    return struct(
        F.expr(
            f"if({_rule_applies_sql(rule)}, xxhash64({rule_index}, {', '.join(rule.exact)}), NULL) AS group"
        ),
        F.expr(f"string({rule.spelled or 'NULL'}) AS text"),
        (isnull(rule.lacking) if rule.lacking else lit(True)).alias("seeks"),
    )


def _explode_blocks(members: DataFrame) -> DataFrame:
    """Explode each group member into one row per blocking key.

    Keys are derived from the text itself, each single-character deletion, and its character set.
    """
    deletion_sql = "concat(left(text, n), substr(text, n + 2))"
    deletion_hashes = (
        f"transform(sequence(0, length(text)), n -> xxhash64(group, {deletion_sql}))"
    )
    variant_hashes = f"array_distinct(array_append({deletion_hashes}, xxhash64(group, {distinct_letters_sql('text')})))"
    block_sql = f"explode(if(text IS NULL, array(group), {variant_hashes})) AS block"
    return members.selectExpr("key", "group", "seeks", block_sql)


def _filter_candidate_blocks(members: DataFrame, num_partitions: int) -> DataFrame:
    """Return the members of blocks that yield at least one pair, with the block's `size`.

    Each block belongs to one group, so members are partitioned by group and their many spelling
    variants are never shuffled. Only hot groups, too large for one task, are exploded first.
    """
    aggs = {"size": count("*"), "sought": bool_or("seeks")}
    has_pairs = "size > 1 AND sought"

    def filter_pairable(df: DataFrame, *partition_cols: str) -> DataFrame:
        window_cols = {
            name: agg.over(Window.partitionBy(*partition_cols))
            for name, agg in aggs.items()
        }
        return df.withColumns(window_cols).filter(has_pairs)

    hot_groups = hot_key_hashes(members, ["group"])
    is_hot = key_hash(["group"]).isin(hot_groups)
    regular_members = filter_pairable(
        members.filter(~is_hot).repartition(num_partitions, "group"), "group"
    )
    regular_blocks = filter_pairable(
        _explode_blocks(regular_members), "group", "block"
    ).drop("group")
    if not hot_groups:
        return regular_blocks
    hot_blocks = _explode_blocks(members.filter(is_hot)).drop("group")
    return regular_blocks.unionByName(
        with_group_totals(hot_blocks, ["block"], aggs).filter(has_pairs)
    )


def _pairs_within_blocks(blocks: DataFrame, part_records: int) -> DataFrame:
    num_salts = f"ceil(size / {part_records})"
    salt = f"pmod(xxhash64(key), {num_salts})"
    all_salts = f"explode(sequence(0, {num_salts} - 1))"
    salted_exprs = ["key", "block", salt, all_salts]
    join_keys = ["block", "part_of_a", "part_of_b"]
    left = blocks.filter("seeks").selectExpr(*salted_exprs).toDF("a", *join_keys)
    right = blocks.selectExpr(*salted_exprs).toDF(
        "b", "block", "part_of_b", "part_of_a"
    )
    pairs = left.join(right, join_keys).filter("a <> b")
    return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
