"""Each pipeline stage removes only the content it targets. All texts are synthetic."""

import random
from functools import partial

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import assert_extra_columns_preserved, generate_words, table
from wardline.llm import language
from wardline.llm.frames import hash_fraction
from wardline.operators.sizing import materialize

RNG = random.Random(0)
BASE, PASSAGE, ITEM, INTRO, OTHER = (
    " ".join(generate_words(RNG, n)) for n in (300, 60, 20, 80, 90)
)
DIRTY_TEXTS = {
    100: None,
    101: "",
    102: "1234 !!!",
    103: "这是一种完全不同的语言" * 5,
    110: BASE,
    111: BASE,
    112: BASE + " wb wc",
    120: f"{OTHER}\n{PASSAGE}",
    121: f"{INTRO}\n{PASSAGE}",
    122: PASSAGE,
    130: f"{ITEM} wb",
    140: " ".join(generate_words(RNG, 100_000)),
    None: "wb wc wd",
}
CLEAN_TEXTS = {
    doc_id: " ".join(generate_words(RNG, 1 + 5 * doc_id)) + " \n"
    for doc_id in range(30)
}


def make_corpus_df(spark, texts):
    rows = [
        (doc_id, text, "xx" if doc_id else None, None, len(text or ""))
        for doc_id, text in texts
    ]
    string_type, int_type = pa.string(), pa.int64()
    return table(
        spark,
        rows,
        doc_id=int_type,
        text=string_type,
        lang=string_type,
        source=string_type,
        n_chars=int_type,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = make_corpus_df(
        spark, [*CLEAN_TEXTS.items(), *DIRTY_TEXTS.items(), (5, CLEAN_TEXTS[5])]
    )
    foreign_df = docs_df.filter("doc_id = 103").replace("xx", None, "lang")
    docs_df.filter("doc_id IS DISTINCT FROM 103").union(foreign_df).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    benchmark_df = table(
        spark, [(1, ITEM), (None, None)], item_id=pa.int64(), text=pa.string()
    )
    benchmark_df.write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    removed_ids_by_stage = [{100, 101, 102, 103}, {111, 112, None}, {122}, {130}]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        filtered_df = materialize(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        assert set(collect_sorted_rows(docs_df, "doc_id")) - set(
            collect_sorted_rows(filtered_df, "doc_id")
        ) == set(zip(removed_ids))
        docs_df = filtered_df
    texts = (
        CLEAN_TEXTS
        | {doc_id: DIRTY_TEXTS[doc_id] for doc_id in (110, 120, 140)}
        | {121: INTRO}
    )
    expected = [
        (doc_id, text, "xx", len(text)) for doc_id, text in sorted(texts.items())
    ]
    assert collect_sorted_rows(docs_df, "doc_id", "text", "lang", "n_chars") == expected


@pytest.mark.parametrize("sample_bytes", [16 << 20, 2000])
def test_drops_mislabeled_foreign_text_regardless_of_sample_size(
    spark, monkeypatch, sample_bytes
):
    train = partial(language.train_languages, sample_bytes=sample_bytes)
    monkeypatch.setattr(language, "train_languages", train)
    # Give the foreign-language duplicates the first and last IDs in sampling order.
    first_id, rare_id, *other_ids, last_id = (
        row.id for row in spark.range(33).sort(hash_fraction("id")).collect()
    )
    rows = [
        (doc_id, text, "xx") for doc_id, text in zip(other_ids, CLEAN_TEXTS.values())
    ]
    rows += [
        (first_id, DIRTY_TEXTS[103], "xx"),
        (last_id, DIRTY_TEXTS[103], "xx"),
        (rare_id, "да нет " * 9, "yy"),
    ]
    docs_df = table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "")
    assert collect_sorted_rows(filtered_df, "doc_id") == sorted(
        zip([rare_id, *other_ids])
    )


def test_full_pipeline_produces_tokens_that_round_trip(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    assert collect_sorted_rows(
        result_df.filter("round_trip AND n_tokens > 0"), "doc_id"
    ) == list(zip([*CLEAN_TEXTS, 110, 120, 121, 140]))
    assert_extra_columns_preserved(result_df)


@pytest.mark.parametrize("place, survivors", list(enumerate([3, 3, 5, 5, 5])))
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, place, survivors):
    _, stage = corpus_pipeline.STAGES[place]
    edge_cases_df = make_corpus_df(
        spark, [(1, "wb wc"), (1, "wb wc"), (2, None), (3, ""), (None, "wb")]
    )
    assert stage(spark, edge_cases_df, folder).count() == survivors
    assert stage(spark, make_corpus_df(spark, []), folder).isEmpty()
