"""Record linkage tests on synthetic patients with known duplicate registrations."""

import random
from datetime import date, timedelta
from itertools import combinations
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import expr

from tests.comparing import query_rows, collect_sorted_rows
from tests.extracts import add_ingestion_metadata, write_extract
from tests.shuffles import record_writes, get_planned_shuffles
from wardline.models.matching import (
    probabilistic_patient_matching,
    probable_patient_clusters,
)
from wardline.operators.blocking import BlockingRule, candidate_pairs
from wardline.operators.sizing import materialize


def test_candidate_pairs_match_blocking_rules(spark, either_plan):
    rng = random.Random(3)
    values = [
        "ann",
        "ann",
        "ann",
        "anna",
        "nan",
        "bo",
        "cy",
        "di",
        "ed",
        "flo",
        "gus",
        "",
        None,
    ]
    records = [dict(zip("wxyz", rng.choices(values, k=4))) for _ in range(200)]
    records += [
        dict(w="ann", x="ann", y="ann", z=rng.choice(values)) for _ in range(100)
    ]
    rules = [
        BlockingRule(("w", "x"), spelled="y"),
        BlockingRule(("z",), spelled="w"),
        BlockingRule(("x", "y", "z")),
    ]
    rules.append(BlockingRule(("w", "z"), lacking="x"))

    def get_fuzzy_keys(text):
        deletion_variants = (
            text[:pos] + text[pos + 1 :] for pos in range(len(text) + 1)
        )
        return {*deletion_variants, frozenset(text)}

    def matches_rule(left, right, rule):
        if any(left[name] is None or left[name] != right[name] for name in rule.exact):
            return False
        if left.get(rule.lacking) is not None and right.get(rule.lacking) is not None:
            return False
        texts = [record.get(rule.spelled, "") for record in (left, right)]
        return None not in texts and get_fuzzy_keys(texts[0]) & get_fuzzy_keys(texts[1])

    canonical_ids = [records.index(record) for record in records]
    expected = [
        (a, b)
        for a, b in combinations(range(len(records)), 2)
        if canonical_ids[a] == a and canonical_ids[b] in (a, b)
        if any(matches_rule(records[a], records[b], rule) for rule in rules)
    ]
    rows = [(record_id, *record.values()) for record_id, record in enumerate(records)]
    schema = "id int, w string, x string, y string, z string"
    records_df = materialize(spark.createDataFrame(rows, schema))
    assert (
        collect_sorted_rows(candidate_pairs(records_df, "id", rules, part_records=4))
        == expected
    )


def test_finds_duplicates_with_typo_and_city_change_at_any_block_size(spark, tmp_path):
    rng = random.Random(5)

    def generate_name():
        return "".join(rng.choices(ascii_lowercase, k=8))

    cities = [generate_name() for _ in range(40)]
    rows = []
    duplicate_pairs = set()
    for block_size in (9, 100, 5000):
        last_name = generate_name()
        birth_date = f"19{block_size % 97:02}-05-06"
        for i in range(block_size):
            first_name, gender, (city, new_city) = (
                generate_name(),
                rng.choice("FM"),
                rng.sample(cities, 2),
            )
            rows.append(
                (f"P{block_size}-{i}", first_name, last_name, gender, birth_date, city)
            )
            if i < 9:
                rows.append(
                    (
                        f"T{block_size}-{i}",
                        first_name[1:],
                        last_name,
                        gender,
                        birth_date,
                        new_city,
                    )
                )
                duplicate_pairs.add((f"P{block_size}-{i}", f"T{block_size}-{i}"))
    for i in range(len(rows) // 2):
        placeholder = rng.choice(
            [("Unknown", "Patient", None, "1900-01-01"), ("J", "Doe", "M", "1970")]
        )
        rows.append((f"U{i}", *placeholder, rng.choice(cities)))

    extract = write_extract(tmp_path, patient_raw=add_ingestion_metadata(rows))
    pairs_df = probabilistic_patient_matching(spark, extract)
    non_placeholder_df = pairs_df.filter("patient_id_a NOT LIKE 'U%'")
    scored_pairs = set(
        collect_sorted_rows(non_placeholder_df, "patient_id_a", "patient_id_b")
    )
    assert duplicate_pairs <= scored_pairs and len(scored_pairs) < 2 * len(
        duplicate_pairs
    )
    # The more patients share a last name and birth date, the weaker they are as match evidence.
    by_block_size = non_placeholder_df.groupBy(
        expr("int(regexp_substr(patient_id_a, '[0-9]+'))")
    )
    prob_small, prob_medium, prob_large = (
        min_prob
        for _, min_prob in collect_sorted_rows(by_block_size.min("match_probability"))
    )
    assert prob_small >= 0.9 and prob_small > prob_medium > prob_large
    assert pairs_df.filter("patient_id_a LIKE 'U%'").count() < len(rows) / 3


@pytest.fixture(scope="module")
def register(tmp_path_factory):
    """Return an extract and its true duplicate ID pairs. About a third of the rows are placeholders."""
    rng = random.Random(4)

    def generate_names(count):
        return ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(count)]

    first_names = generate_names(150)
    last_names = generate_names(400)
    cities = generate_names(25)
    rows, duplicate_pairs = [], set()
    for i in range(2000):
        birth_date = str(date(1930, 1, 1) + timedelta(days=rng.randrange(30_000)))
        first_name = rng.choice(first_names)
        last_name = rng.choice(last_names)
        city = rng.choice(cities)
        gender = rng.choice("FM")
        rows.append((f"P{i}", first_name, last_name, gender, birth_date, city))
        rows += [(f"U{i}", "Unknown", "Patient", None, "1900-01-01", city)] * (i % 2)
        if i % 8 == 0:
            variation = rng.choice(
                ["name", "marriage", "move", "date", "name and move"]
            )
            first_name = (
                first_name[:3] + first_name[4:]
                if "name" in variation
                else first_name.upper()
            )
            last_name = rng.choice(last_names) if variation == "marriage" else last_name
            city = rng.choice(cities) if "move" in variation else city
            birth_date = (
                birth_date[:3] + str((int(birth_date[3]) + 4) % 10) + birth_date[4:]
                if variation == "date"
                else birth_date
            )
            rows.append((f"T{i}", first_name, last_name, gender, birth_date, city))
            duplicate_pairs.add((f"P{i}", f"T{i}"))
    return (
        write_extract(
            tmp_path_factory.mktemp("register"),
            patient_raw=add_ingestion_metadata(rows),
        ),
        duplicate_pairs,
    )


def test_matches_duplicates_but_not_placeholders(spark, register):
    extract, duplicate_pairs = register
    pairs_df = probabilistic_patient_matching(spark, extract).filter(
        "match_probability > 0.5"
    )
    predicted_pairs = set(collect_sorted_rows(pairs_df, "patient_id_a", "patient_id_b"))
    assert len(predicted_pairs & duplicate_pairs) >= 0.97 * len(duplicate_pairs)
    assert len(predicted_pairs - duplicate_pairs) <= 0.03 * len(predicted_pairs)


def test_probable_duplicates_share_a_cluster(spark, register):
    extract, duplicate_pairs = register
    linked_df = probable_patient_clusters(spark, extract).filter(
        "patient_id <> person_id"
    )
    predicted_pairs = set(collect_sorted_rows(linked_df, "person_id", "patient_id"))
    assert len(predicted_pairs & duplicate_pairs) >= 0.95 * len(duplicate_pairs)
    assert len(predicted_pairs - duplicate_pairs) <= 0.02 * len(predicted_pairs)


@pytest.mark.parametrize("extract", ["awkward_extract", "empty_extract"])
def test_every_patient_is_in_one_cluster(spark, request, extract):
    extract = request.getfixturevalue(extract)
    patient_ids = query_rows(
        "SELECT patient_id FROM patients WHERE patient_id IS NOT NULL", extract
    )
    assert (
        collect_sorted_rows(probable_patient_clusters(spark, extract), "patient_id")
        == patient_ids
    )


def test_singleton_fuzzy_keys_are_not_materialized_or_shuffled(spark, monkeypatch):
    records = [(1, "marianne", "li"), (2, "mariane", "li"), (3, "konstantin", "li")]
    records = materialize(
        spark.createDataFrame(records, "id int, first string, last string")
    )
    written_dfs = record_writes(monkeypatch, spark)
    assert collect_sorted_rows(
        candidate_pairs(records, "id", [BlockingRule(("last",), spelled="first")])
    ) == [(1, 2)]
    assert max(df.count() for df in written_dfs) == 4
    assert not any(
        "block" in shuffle.columns
        for df in written_dfs
        for shuffle in get_planned_shuffles(df)
    )


def test_joins_exclude_random_pairs_and_rarity_columns(spark, register, monkeypatch):
    written_dfs = record_writes(monkeypatch, spark)
    probabilistic_patient_matching(spark, register[0])
    assert not any(
        "is_random" in shuffle.columns
        for df in written_dfs
        for shuffle in get_planned_shuffles(df)
    )
    assert not any("city_rarity" in df.columns for df in written_dfs)
