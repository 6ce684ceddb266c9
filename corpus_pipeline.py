"""From raw documents to token ids: filter by language, deduplicate, decontaminate and encode.

Each stage takes a Spark session, the output of the previous stage, and the data directory.
All stages except the last preserve the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, expr, length, size, struct, when

from wardline.llm import bpe
from wardline.llm.decontamination import find_benchmark_matches
from wardline.llm.frames import settled, text_of
from wardline.llm.jaccard import jaccard_components
from wardline.llm.language import cross_identify
from wardline.llm.queries import read_table
from wardline.llm.substrings import remove_duplicate_substrings
from wardline.operators.ranks import top_n_per_group
from wardline.operators.sizing import IterationCheckpointer
from wardline.session import build_session

# Text in a known language compresses to 2-4 bits per byte. At 8, no model compresses it at all.
MAX_BITS_PER_BYTE = 8.0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in `lang`.

    Each text is scored by models trained on other texts, so a mislabelled text in an unknown
    language is still dropped. A null `lang` is filled with the prediction. If no document is
    labelled, every text containing a letter is kept as `und`.
    """
    scored_df = cross_identify(_pack_extra_columns(docs), docs)
    is_known = coalesce(
        col("bits_per_byte") <= MAX_BITS_PER_BYTE, text_of().rlike(r"\p{L}")
    )
    extra_columns = col("rest").withField("lang", coalesce("rest.lang", "lang_pred"))
    return _unpack_extra_columns(
        scored_df.filter(is_known).withColumn("rest", extra_columns), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster (5-word shingles, Jaccard >= 0.8).

    Texts without words match nothing and are kept. For duplicate ids, the row whose text sorts last
    is kept. Rows with a null id are dropped.
    """
    components_df = jaccard_components(docs, width=5, threshold=0.8, count_links=False)
    canonical_ids_df = components_df.filter("doc_id = component_id").select("doc_id")
    deduped_df = top_n_per_group(
        _pack_extra_columns(docs), ["doc_id"], [desc("text")], 1, "rank"
    )
    return _unpack_extra_columns(deduped_df.join(canonical_ids_df, "doc_id"), docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, and update `n_chars`.

    Documents with all words removed are dropped. Those with no words or no removals are unchanged.
    """
    deduped_df = remove_duplicate_substrings(
        _pack_extra_columns(docs), window=50
    ).filter("n_removed = 0 OR n_removed < n_words")
    n_chars = when(col("n_removed") > 0, length("kept_text")).otherwise(
        col("rest.n_chars")
    )
    updates = {
        "text": col("kept_text"),
        "rest": col("rest").withField("n_chars", n_chars),
    }
    return _unpack_extra_columns(deduped_df.withColumns(updates), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for each `doc_id`, including null, whose text matches a `benchmark` item."""
    matches_df = find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    leaked_ids_df = settled(
        matches_df.select(col("doc_id").alias("leaked_id")).distinct()
    )
    return _unpack_extra_columns(
        _pack_extra_columns(docs).join(
            leaked_ids_df, expr("doc_id <=> leaked_id"), "left_anti"
        ),
        docs,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` (whether the ids decode back to the text).

    Null text yields no tokens. All rows are kept, and existing columns with these names are replaced.
    """
    ranks = bpe.read_ranks()
    input_df = docs.drop("token_ids", "n_tokens", "round_trip")
    return _unpack_extra_columns(
        bpe.round_trip(_pack_extra_columns(input_df), ranks),
        input_df,
        token_ids=col("token_ids"),
        n_tokens=size("token_ids").cast("long"),
        round_trip=col("decoded") == text_of().cast("binary"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text, rest), nesting all but `text` to avoid collisions with operator columns."""
    extra_columns = struct("*").dropFields("text")
    return docs.select("doc_id", "text", extra_columns.alias("rest"))


def _unpack_extra_columns(
    packed_df: DataFrame, docs: DataFrame, **new_columns: Column
) -> DataFrame:
    """Restore the columns of `docs` from `_pack_extra_columns` output and append `new_columns`."""
    original_columns = {name: col("rest")[name] for name in docs.columns} | {
        "text": col("text")
    }
    return packed_df.select(
        *(
            column.alias(name)
            for name, column in (original_columns | new_columns).items()
        )
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder to write the result to, as Parquet"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
