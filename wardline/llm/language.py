"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts of length 0 to `order`, with next-byte counts. A byte is
encoded in the longest context in which it was observed, at the cost of one escape for each longer
context (method C with exclusions: Moffat, "Implementing the PPM Data Compression Scheme", 1990).
Counts are frozen after training, and the language with the shortest code length is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    xxhash64,
)

from wardline.llm.arrays import (
    RaggedArray,
    find_in_sorted,
    iter_text_slices,
    lengths_to_offsets,
    concat_ranges,
)
from wardline.llm.frames import annotate, hash_fraction, settled, text_of

UNDETERMINED = "und"
MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class _ContextLevel:
    """Counts for one context length. Each n-gram packs a context and next byte into an integer."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    # Total count of each context's observed bytes in the next shorter context; excluded on escape.
    excluded: np.ndarray


class ContextTree:
    """Frozen n-gram counts for one language at every context length, including zero."""

    def __init__(self, ngram_counts: pa.Table, order: int) -> None:
        """Build the tree from `ngram_counts` (length, gram, count), sorted by ascending gram.

        `length` is the context length. Each context and its suffixes must have all their n-grams.
        """
        self._levels: dict[int, _ContextLevel] = {}
        for length in range(order + 1):
            level_counts = ngram_counts.filter(pc.field("length") == length)
            ngrams = level_counts["gram"].to_numpy()
            counts = level_counts["count"].to_numpy()
            contexts, context_idx = np.unique(ngrams >> 8, return_inverse=True)
            parent_counts = np.zeros(len(ngrams))
            if parent := self._levels.get(length - 1):
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, _last_bytes(ngrams, length))
                ]
            self._levels[length] = _ContextLevel(
                ngrams,
                counts,
                contexts,
                totals=np.bincount(context_idx, counts),
                escapes=np.bincount(context_idx),
                excluded=np.bincount(context_idx, parent_counts),
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        probs = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(self._levels.items()):
            suffixes = _last_bytes(ngrams[pending], length + 1)
            context_hits, context_idx = find_in_sorted(level.contexts, suffixes >> 8)
            ngram_hits, ngram_idx = find_in_sorted(level.grams, suffixes[context_hits])
            escapes = level.escapes[context_idx]
            rows = pending[context_hits]
            count = escapes.astype(float)
            count[ngram_hits] = level.counts[ngram_idx]
            probs[rows] *= count / (
                level.totals[context_idx] + escapes - excluded[rows]
            )
            excluded[rows] = level.excluded[context_idx]
            pending = np.delete(pending, context_hits[ngram_hits])
        probs[pending] /= 256 - len(self._levels[0].grams)
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, ordered by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a text-by-language matrix of code lengths in bits, and bytes encoded per text."""
        ngrams = _extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams.values).dictionary_encode()
        unique_ngrams, inverse = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        inverse = inverse[encoded.indices.to_numpy()]
        bits = [
            ngrams.sums(tree.code_lengths(unique_ngrams)[inverse])
            for tree in self.trees.values()
        ]
        return np.column_stack(bits), ngrams.lengths

    def predict(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        if not self.trees:
            num_rows = len(texts)
            return [
                pa.repeat(UNDETERMINED, num_rows),
                np.zeros(num_rows),
                pa.nulls(num_rows, pa.float64()),
            ]
        bits, lengths = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        has_no_letters = ~pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predicted_idx = pa.array(bits.argmin(axis=1), mask=has_no_letters)
        return [
            pa.array(list(self.trees)).take(predicted_idx).fill_null(UNDETERMINED),
            np.where(
                has_no_letters, 0.0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            ),
            pa.array(min_bits / np.maximum(lengths, 1), mask=has_no_letters),
        ]


def train_languages(
    labelled: DataFrame,
    order: int = 4,
    sample_bytes: int = 16 << 20,
    max_grams: int = 1_000_000,
) -> LanguageModel:
    """Train a PPM model by counting the byte n-grams in `text` for each `lang`.

    Each language is trained on a deterministic sample of whole documents with an expected size of
    at most `sample_bytes`. Contexts of every length are counted over the full sample. `max_grams`
    is split evenly across languages, and each n-gram takes about 100 bytes. A language over budget
    has whole contexts pruned, longest first and then least frequent, but never the empty context.
    Their bytes back off to shorter contexts, whose counts stay complete. Rows with a null language
    or no letters are ignored, and duplicate rows are counted each time.
    """
    if not 0 <= order <= 6:
        raise ValueError(
            "The order must be from 0 to 6, so that a gram fits a signed long."
        )
    train_df = labelled.select(
        "doc_id", col("lang").cast("string"), text_of().alias("text")
    )
    train_df = train_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sizes = (
        train_df.groupBy("lang")
        .agg(F.sum(octet_length("text")))
        .take(MAX_LANGUAGES + 1)
    )
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} different languages.")
    if not sizes:
        return LanguageModel({}, order)
    names, totals = zip(*sorted(sizes))

    language_idx = (array_position(lit(list(names)), col("lang")) - 1).cast("int")
    fraction = get(lit([sample_bytes / total for total in totals]), language_idx)
    sample_df = train_df.filter(hash_fraction("doc_id") < fraction).select(
        language_idx.alias("language"), "text"
    )
    max_order_counts = (
        sample_df.mapInArrow(
            lambda batches: _count_ngrams(batches, order),
            "language int, gram long, count long",
        )
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
    )
    all_order_counts = settled(
        max_order_counts.withColumn("length", explode(sequence(lit(0), lit(order))))
        .withColumn("gram", expr("gram & (shiftleft(1L, 8 * length + 8) - 1)"))
        .groupBy("language", "length", "gram")
        .agg(F.sum("count").alias("count"))
    )
    counts = (
        _prune_contexts(all_order_counts, max_grams // len(names))
        .toArrow()
        .sort_by("gram")
    )
    trees = {}
    for language, name in enumerate(names):
        if language_counts := counts.filter(pc.field("language") == language):
            trees[name] = ContextTree(language_counts, order)
    return LanguageModel(trees, order)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its probability `score`, and `bits_per_byte`, computed on the full `text`.

    Text is lowercased and each run of non-letters becomes a space. High bits per byte indicate that
    no known language fits. Text that is null or has no letters gets `und`, score 0 and null bits,
    as does all text if the model is empty. Ties resolve to the first language by name. All rows,
    including duplicates, and other columns are preserved; existing output columns are overwritten.
    """
    fields = "lang_pred string, score double, bits_per_byte double"
    return annotate(docs, text_of(), fields, model.predict)


def cross_identify(docs: DataFrame, labelled: DataFrame, **options: int) -> DataFrame:
    """Run `identify_languages` out of fold, for `docs` that may overlap the `labelled` data.

    A text would match any label it was trained on. To avoid this leakage, texts are hashed into two
    folds, keeping exact duplicates together, and each fold is scored by a model trained on the
    other. A fold's own model is used only for languages the other lacks, e.g. those with one text.
    """
    folds = [pmod(xxhash64("text"), lit(2)) == fold_idx for fold_idx in range(2)]
    models = [train_languages(labelled.filter(fold), **options) for fold in folds]
    predictions = []
    for fold, fold_model, other_model in zip(folds, models, reversed(models)):
        trees = dict(sorted((fold_model.trees | other_model.trees).items()))
        predictions.append(
            identify_languages(
                docs.filter(fold), LanguageModel(trees, fold_model.order)
            )
        )
    return predictions[0].union(predictions[1])


def _prune_contexts(counts: DataFrame, ngram_budget: int) -> DataFrame:
    """Keep each language's shortest, then most frequent contexts, up to `ngram_budget` n-grams.

    Contexts of equal length and frequency are kept or dropped together, so only groups are ranked.
    """
    contexts = counts.groupBy("language", "length", shiftright("gram", 8)).agg(
        F.sum("count").alias("total"),
        collect_list(struct("gram", "count")).alias("grams"),
    )
    group_keys = ["language", "length", "total"]
    rank_window = Window.partitionBy("language").orderBy("length", desc("total"))
    sort_key = struct("length", (-col("total")).alias("rarity"))
    cutoffs = (
        contexts.groupBy(*group_keys)
        .agg(F.sum(size("grams")).alias("size"))
        .withColumn("filled", F.sum("size").over(rank_window))
        .filter((col("filled") <= ngram_budget) | (col("length") == 0))
        .groupBy("language")
        .agg(F.max(sort_key).alias("last"))
    )
    retained_df = contexts.join(broadcast(cutoffs), "language").filter(
        sort_key <= col("last")
    )
    return retained_df.select("language", "length", inline("grams"))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in iter_text_slices(texts):
                ngrams, counts = np.unique(
                    _extract_ngrams(chunk, order).values, return_counts=True
                )
                languages = np.full(len(ngrams), language, np.int32)
                yield pa.record_batch(
                    {"language": languages, "gram": ngrams, "count": counts}
                )


def _extract_ngrams(texts: pa.Array, order: int) -> RaggedArray:
    """Pack each byte of normalized text with the preceding `order` bytes, left-padded by spaces."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    )
    padded = RaggedArray.of_bytes(
        pc.binary_replace_slice(normalized, 0, 0, " " * order)
    )
    count = max(len(padded.values) - order, 0)
    ngrams = np.zeros(count, np.int64)
    for offset in range(order + 1):
        ngrams <<= 8
        ngrams |= padded.values[offset : offset + count]
    lengths = padded.lengths - order
    return RaggedArray(
        ngrams[concat_ranges(padded.offsets[:-1], lengths)], lengths_to_offsets(lengths)
    )


def _last_bytes(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & ((1 << 8 * count) - 1)
