"""Detect license notices anywhere in a text using only built-in Spark expressions.

Texts are shingled into word bigrams. Sliding windows of shingles are hashed into MinHash LSH bands
and joined to template windows on the band hash. The passage around each candidate window is then
verified by computing the exact containment of the template's shingles. This all happens during the
scan of the texts; only candidate passages and ids are shuffled.

A passage that contains four consecutive words of a template, or all of a three-word template, has a
window with Jaccard similarity of at least 0.5 to a template window. The number of bands is the
minimum needed for such a pair to collide with the target probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    array_sort,
    broadcast,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    xxhash64,
    zip_with,
)

from wardline.llm.frames import settled, text_of
from wardline.llm.license_templates import TEMPLATES, TERMS, Template
from wardline.operators.reshaping import union_by_name

WINDOW, STRIDE, BAND_ROWS = 4, 2, 2
WINDOW_SIMILARITY = 0.5

# The corpus is scanned once per batch of templates of up to this many characters. Template bands
# are broadcast at about 3 kB per word, so this keeps each broadcast below 100 MB.
BLOCK_CHARS = 64_000

_WORD_PATTERN = r"\p{L}+|\p{N}+(?:\.\p{N}++)*+"


def band_count(miss_probability: float) -> int:
    """Return the bands needed to keep misses at WINDOW_SIMILARITY within `miss_probability`."""
    return math.ceil(
        math.log(miss_probability) / math.log(1 - WINDOW_SIMILARITY**BAND_ROWS)
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Detect licenses where a passage has at least `min_containment` of a template's shingles.

    Returns (doc_id, license, terms, containment, licenses): the most restrictive match and all
    matched names. Case and punctuation are ignored. Only the best match per family counts,
    including ties. Documents without a notice, including null or empty ones, get nulls and an
    empty list. Rows are grouped by id, with null ids forming one group; other columns are ignored.

    Accepts any number of templates, each of at least three words and at most `block_chars` chars.
    """
    if not templates or any(len(template.text.split()) < 3 for template in templates):
        raise ValueError("There must be templates, and each needs three words or more.")
    if any(len(template.text) > block_chars for template in templates):
        raise ValueError(f"A template may have {block_chars} characters at most.")
    num_bands = band_count(miss_probability)
    *earlier_matches, last_matches = (
        _match_templates(docs, batch, min_containment, num_bands)
        for batch in _batch_templates(templates, block_chars)
    )
    return _summarize_by_document(
        docs, union_by_name([*map(settled, earlier_matches), last_matches])
    )


def _batch_templates(
    templates: Sequence[Template], block_chars: int
) -> Iterator[list[Template]]:
    batch, remaining_chars = [], block_chars
    for template in templates:
        if len(template.text) > remaining_chars:
            yield batch
            batch, remaining_chars = [], block_chars
        batch.append(template)
        remaining_chars -= len(template.text)
    yield batch


def _match_templates(
    docs: DataFrame,
    templates: Sequence[Template],
    min_containment: float,
    num_bands: int,
) -> DataFrame:
    templates_df = _shingle_text(_templates_to_df(docs, templates)).withColumnRenamed(
        "shingles", "wording"
    )
    band_index = _hash_window_bands(templates_df, "wording", 1, num_bands).select(
        "band_hash",
        "template",
        col("start").alias("template_start"),
        col("window").alias("template_window"),
        size("wording").alias("length"),
    )
    shingled_docs = _shingle_text(docs.select("doc_id", text_of().alias("text")))
    candidates = _hash_window_bands(shingled_docs, "shingles", STRIDE, num_bands).join(
        broadcast(band_index), "band_hash"
    )

    # The passage is the template's aligned span, padded by a quarter of its length on each side.
    margin = WINDOW + expr("length div 4")
    passage_start = greatest(col("start") - col("template_start") - margin, lit(0))
    passages = (
        candidates.filter("size(array_intersect(window, template_window)) > 1")
        .select(
            "doc_id",
            "template",
            F.slice("shingles", passage_start + 1, col("length") + 2 * margin).alias(
                "passage"
            ),
        )
        .distinct()
    )
    containment_sql = (
        "size(array_intersect(wording, passage)) / size(array_distinct(wording))"
    )
    return (
        passages.join(broadcast(templates_df), "template")
        .withColumn("containment", expr(containment_sql))
        .filter(col("containment") >= min_containment)
        .select("doc_id", "license", "family", "terms", "containment")
    )


def _templates_to_df(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    rows = [
        struct(*map(lit, (idx, *template))) for idx, template in enumerate(templates)
    ]
    df = docs.sparkSession.range(1, numPartitions=1).select(inline(array(*rows)))
    return df.toDF("template", *Template._fields)


def _shingle_text(df: DataFrame) -> DataFrame:
    """Replace `text` with `shingles`, the hashes of its word bigrams in text order."""
    count = greatest(size("words") - 1, lit(0))
    shingles = zip_with(
        F.slice("words", 1, count),
        F.slice("words", 2, count),
        lambda a, b: xxhash64(a, b),
    )
    words = regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    return (
        df.withColumn("words", words)
        .withColumn("shingles", shingles)
        .drop("text", "words")
    )


def _hash_window_bands(
    df: DataFrame, shingles_col: str, stride: int, num_bands: int
) -> DataFrame:
    """Explode to one row per window and band, with the window's `start` and the `band_hash`.

    Trailing windows are padded with the last shingle. Outer generators are used because Spark
    would recompute the shingles to filter the input of an inner generator.
    """
    last_idx = greatest(size(shingles_col) - 1, lit(0))
    window_cols = {
        f"_member_{offset}": get(shingles_col, least(col("start") + offset, last_idx))
        for offset in range(WINDOW)
    }

    def min_hash(band_row: int) -> Column:
        permutation = col("_band").bitwiseOR(band_row << 32)
        return least(
            *(xxhash64(col(name).bitwiseXOR(permutation)) for name in window_cols)
        )

    return (
        df.withColumn("start", explode_outer(sequence(lit(0), last_idx, lit(stride))))
        .withColumns(window_cols)
        .withColumn("_band", explode(lit(list(range(num_bands))).cast("array<long>")))
        .withColumn("band_hash", xxhash64(*map(min_hash, range(BAND_ROWS))))
        .withColumn("window", array(*window_cols))
    )


def _summarize_by_document(docs: DataFrame, matches: DataFrame) -> DataFrame:
    strictness = array_position(lit(list(TERMS)), col("terms"))
    match = struct(strictness, "containment", "license", "terms", "family")
    matches_by_doc = (
        matches.select("doc_id", match.alias("match"))
        .unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(collect_set("match").alias("found"))
    )
    has_better_match = (
        "exists(found, b -> b.family = a.family AND b.containment > a.containment)"
    )
    return (
        matches_by_doc.withColumn(
            "best", expr(f"filter(found, a -> NOT {has_better_match})")
        )
        .withColumn("strictest", array_max("best"))
        .select(
            "doc_id",
            "strictest.license",
            "strictest.terms",
            "strictest.containment",
            array_sort(array_distinct("best.license")).alias("licenses"),
        )
    )
