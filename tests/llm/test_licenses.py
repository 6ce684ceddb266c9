"""Test that license notices are detected at any position in synthetic documents."""

import random
import re
from itertools import pairwise

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_words
from wardline.llm.license_templates import TEMPLATES, Template
from wardline.llm.licenses import (
    BAND_ROWS,
    WINDOW_SIMILARITY,
    band_count,
    scan_licenses,
)

MIT_GRANT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)


def test_detects_every_template_at_any_offset_without_false_positives(spark):
    rng = random.Random(0)
    cases = [
        (template, prefix_len, suffix_len)
        for template in TEMPLATES
        for prefix_len in range(6)
        for suffix_len in (0, 7)
    ]
    texts = [
        " ".join(
            [
                *generate_words(rng, prefix_len),
                template.text,
                *generate_words(rng, suffix_len),
            ]
        )
        for template, prefix_len, suffix_len in cases
    ]
    assert collect_sorted_rows(
        scan_licenses(make_documents_df(spark, enumerate(texts)))
    ) == [
        (doc_id, template.license, template.terms, 1.0, [template.license])
        for doc_id, (template, _, _) in enumerate(cases)
    ]


def test_detects_same_licenses_when_templates_span_multiple_blocks(spark):
    docs = make_documents_df(spark, enumerate(template.text for template in TEMPLATES))
    assert collect_sorted_rows(
        scan_licenses(docs, block_chars=1200), "doc_id", "licenses"
    ) == [(doc_id, [template.license]) for doc_id, template in enumerate(TEMPLATES)]


def test_containment_is_exact_and_requires_contiguous_passage(spark):
    words = MIT_GRANT.split()
    filler = generate_words(random.Random(1), 200)
    texts = [
        MIT_GRANT.replace("person", "llama").upper(),
        " ".join(words[:25]),
        " ".join(words[:25] + filler + words[25:]),
        "The rights are all reserved for the license under MIT.",
    ]
    actual = collect_sorted_rows(
        scan_licenses(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "containment",
    )
    num_shingles = len(set(pairwise(re.findall(r"\w+", MIT_GRANT.lower()))))
    assert actual == [
        (0, (num_shingles - 2) / num_shingles),
        (1, None),
        (2, None),
        (3, None),
    ]


def test_handles_edge_case_rows_and_multiple_licenses(spark):
    long_text = "word " * 200_000 + "all rights\nRESERVED"
    dual_license_text = (
        "Licensed under CC BY 4.0, and also licensed under CC BY-NC 4.0."
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (10, MIT_GRANT),
        (None, dual_license_text),
        (None, dual_license_text),
    ]
    assert collect_sorted_rows(
        scan_licenses(make_documents_df(spark, rows)), "doc_id", "terms", "licenses"
    ) == [
        (None, "non-commercial", ["CC-BY-4.0", "CC-BY-NC-4.0"]),
        *[(doc_id, None, []) for doc_id in range(len(EDGE_CASE_TEXTS))],
        (10, "reserved", ["All-Rights-Reserved", "MIT"]),
    ]
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_plan_has_no_python_udfs_or_cross_joins(spark, capsys):
    scan_licenses(make_documents_df(spark, [(1, "text")])).explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_band_count_is_minimal_for_target_false_negative_rate():
    band_miss_probability = 1 - WINDOW_SIMILARITY**BAND_ROWS
    assert (
        band_miss_probability ** band_count(1e-4)
        <= 1e-4
        < band_miss_probability ** (band_count(1e-4) - 1)
    )


@pytest.mark.parametrize(
    "text", ["too short", "far too long " * 10_000], ids=["short", "long"]
)
def test_rejects_templates_with_invalid_length(spark, text):
    with pytest.raises(ValueError):
        scan_licenses(
            make_documents_df(spark, []), [Template("X", "X", "reserved", text)]
        )
