"""Find benchmark items in documents, also with other numbers, names or units. Built-ins only.

Texts become templates: numbers, units and names give way to typed placeholders. Every window of a
document's template is hash-joined with the benchmark's selective windows. A hit puts an item at a
place in a document. That alignment is extended over the whole item, and its slots are then checked.
A re-parameterised question replaces a value by the same value wherever it recurs, and keeps
different people apart. Text that merely has the same outline does not.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_distinct,
    exists,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from wardline.llm.frames import settled, text_of
from wardline.llm.slot_words import NUMBER_WORDS, SENTENCE_STARTERS, UNITS
from wardline.operators.lookups import lookup_join
from wardline.operators.reshaping import union_by_name

# The corpus is scanned once for each block of this many window hashes, which is what is broadcast.
BLOCK_WINDOWS = 4_000_000

_TOKEN_PATTERN = r"[\p{L}\p{M}]+|\p{N}+(?:[.,]\p{N}++)*+|[$€£¥%]"
_TEMPLATE_LEVELS = [0, 1, 2]
_ALIGNMENT_KEYS = ["doc_id", "version", "item_id", "wording", "length", "shift"]


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    shortest_item: int = 5,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """The items of `benchmark` (item_id, text) that each document contains.

    Returns (doc_id, item_id, coverage, reparameterised). A document contains an item if matching
    windows cover `min_tokens` of its tokens, or all of a shorter one. A window counts if it is
    unchanged or its alignment's slots are consistent. Case and punctuation are ignored.
    A passage of slots alone, or of one word over and over between them, is the outline of any table
    or list. It counts with other values only if another part of the item is in its place too.

    Null and empty texts match nothing, nor do items under `shortest_item` tokens, which are too
    common to prove a leak. Repeated rows change nothing. Rows of one id, also the null id, are
    reported together, and other columns are ignored.
    """
    items = settled(_prepare_items(benchmark, shortest_item))
    index = settled(_build_item_windows(items, window, max(min_tokens, window)))
    shape = array("level", "width")
    count, shapes = index.agg(count_distinct("key"), collect_set(shape)).first()
    widths = [
        [width for used, width in shapes if used == level] for level in _TEMPLATE_LEVELS
    ]
    texts = docs.select("doc_id", text_of().alias("text"))
    texts = texts.withColumn("version", xxhash64("doc_id", "text"))
    width = explode(get(lit(widths).cast("array<array<int>>"), col("level")))
    # An unchanged window counts wherever it stands, so one hit does for all its repeats.
    place = when(col("level") > 0, col("start"))
    probes = _explode_windows(
        _explode_templates(_tokenize(texts)).withColumn("width", width)
    ).select("doc_id", "version", "key", place.alias("doc_start"))
    blocks = max(math.ceil(count / block_windows), 1)
    keys = index.select("key").distinct()
    key_blocks = (
        keys.filter(f"pmod(key, {blocks}) = {block}") for block in range(blocks)
    )
    hits = union_by_name(
        settled(probes.join(broadcast(some), "key").distinct()) for some in key_blocks
    )
    hits = lookup_join(hits, index, ["key"], "inner").withColumn(
        "shift", expr("doc_start - start")
    )
    extended = _extend_seeds(hits.filter("level > 0"), texts, items, window)
    unchanged = hits.filter("level = 0").withColumn("found", col("expected"))
    evidence = _find_consistent_tokens(
        extended.unionByName(unchanged.select(extended.columns))
    )
    return (
        evidence.groupBy("doc_id", "item_id", "wording", "length")
        .agg(
            count_distinct("position").alias("covered"),
            bool_or("changed").alias("changed"),
        )
        .filter(col("covered") >= least("length", lit(min_tokens)))
        .groupBy("doc_id", "item_id")
        .agg(
            expr("max(covered / length)").alias("coverage"),
            bool_or("changed").alias("reparameterised"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """One row per doc_id: whether it is `contaminated`, and its `benchmark_matches`."""
    match = struct("item_id", "coverage", "reparameterised").alias("match")
    return (
        find_benchmark_matches(docs, benchmark, **options)
        .select("doc_id", match)
        .unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(sort_array(collect_list("match")).alias("matches"))
        .select("doc_id", (F.size("matches") > 0).alias("contaminated"), "matches")
    )


def _tokenize(rows: DataFrame) -> DataFrame:
    """Replace `text` by its `words` and their slot `kinds`."""

    def kind(token: Column, word: Column) -> Column:
        return (
            when(
                _is_in_word_list(word, NUMBER_WORDS) | token.rlike(r"^\p{N}"),
                "<number>",
            )
            .when(_is_in_word_list(word, UNITS), "<unit>")
            .when(
                token.rlike(r"^\p{Lu}\p{Ll}")
                & ~_is_in_word_list(word, SENTENCE_STARTERS),
                "<name>",
            )
        )

    return (
        rows.withColumn("tokens", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0))
        .withColumn("words", transform("tokens", lambda token: upper(token)))
        .withColumn("kinds", zip_with("tokens", "words", kind))
        .drop("text", "tokens")
    )


def _explode_templates(rows: DataFrame) -> DataFrame:
    """A row for each of three templates of `words` and `kinds`.

    Names are known only by their capitals, which a copy may have lost or gained, and a run of
    placeholders alone would match too much. So besides the template with all slots (`level` 2)
    there is one with numbers and units only (1), and one with none (0).
    """
    levels = rows.withColumn("level", explode(lit(_TEMPLATE_LEVELS)))
    return levels.withColumn("template", zip_with("words", "kinds", _hash_token))


def _hash_token(word: Column, kind: Column) -> Column:
    return xxhash64(when(_is_placeholder(kind), kind).otherwise(word))


def _is_in_word_list(word: Column, words: Sequence[str]) -> Column:
    return word.isin([one.upper() for one in words])


def _is_placeholder(kind: Column) -> Column:
    """Whether a token of this kind is a placeholder in the template of the row's `level`."""
    return kind.isNotNull() & (col("level") >= when(kind == "<name>", 2).otherwise(1))


def _explode_windows(templates: DataFrame) -> DataFrame:
    """One row for each window of `width` symbols, with its `start` and hash `key`."""
    last = greatest(F.size("template") - col("width"), lit(0))
    return templates.withColumn("start", explode(sequence(lit(0), last))).withColumn(
        "key", xxhash64("level", _slice_window("template"))
    )


def _slice_window(tokens: str) -> Column:
    return F.slice(tokens, col("start") + 1, col("width"))


def _prepare_items(benchmark: DataFrame, shortest_item: int) -> DataFrame:
    """(item_id, wording, words, kinds, length) of the different items that are long enough."""
    items = benchmark.select("item_id", text_of().alias("text")).distinct()
    return (
        _tokenize(items.withColumn("wording", xxhash64("item_id", "text")))
        .withColumn("length", F.size("words"))
        .filter(col("length") >= max(shortest_item, 1))
    )


def _build_item_windows(items: DataFrame, window: int, span: int) -> DataFrame:
    """Every window of the items as it stands, and with open slots those that seed alignments.

    A window seeds if half its tokens are different words. Where `span` tokens, or all of a shorter
    item, hold no such window, they are a seed together. That takes two different words, or one
    with numbers in a pattern that the item does not repeat, or any table would fit it everywhere.
    """
    short, long = (least("length", lit(size)) for size in (window, span))
    has_slots = exists("kinds", _is_placeholder)
    templates = _explode_templates(items).filter((col("level") == 0) | has_slots)
    widths = when(col("level") > 0, array(short, long)).otherwise(array(short))
    fixed_words = F.filter("expected", lambda _, at: ~_is_placeholder(get("kind", at)))
    fixed = col("fixed")
    width = col("width")
    once = col("once")
    telling = (
        (width == short)
        & (2 * fixed >= width)
        & (once | exists("kind", _is_placeholder))
    )
    inside = (
        Window.partitionBy("wording", "level")
        .orderBy("start")
        .rangeBetween(0, span - window)
    )
    worded = (fixed > 1) | (fixed == 1) & once & array_contains("kind", "<number>")
    return (
        _explode_windows(templates.withColumn("width", explode(array_distinct(widths))))
        .withColumns(
            {"expected": _slice_window("words"), "kind": _slice_window("kinds")}
        )
        .withColumn("fixed", F.size(array_distinct(fixed_words)))
        .withColumn(
            "once", F.count("*").over(Window.partitionBy("wording", "key")) == 1
        )
        .withColumn("telling", telling)
        .withColumn("seeded", F.max("telling").over(inside))
        .filter(
            expr("level = 0 OR telling") | (width == long) & ~col("seeded") & worded
        )
        .drop("words", "kinds", "template", "fixed", "once", "telling", "seeded")
    )


def _extend_seeds(
    seeds: DataFrame, texts: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    """Every window, selective or not, in which a text fits an item where `seeds` align the two."""
    places = seeds.groupBy("version").agg(
        collect_set(struct("wording", "length", "shift")).alias("places")
    )
    # A text may begin or end in the middle of an item.
    passages = (
        _tokenize(
            lookup_join(texts, settled(places), ["version"], "inner", spread_like=texts)
        )
        .select("doc_id", "version", "words", "kinds", inline("places"))
        .withColumn("skipped", expr("greatest(-shift, 0)"))
        .withColumn(
            "doc_words", expr("slice(words, shift + skipped + 1, length - skipped)")
        )
        .withColumn(
            "doc_kinds", expr("slice(kinds, shift + skipped + 1, length - skipped)")
        )
        .drop("words", "kinds", "length")
    )
    aligned = (
        lookup_join(passages, items, ["wording"], "inner", spread_like=seeds)
        .withColumn("words", expr("slice(words, skipped + 1, size(doc_words))"))
        .withColumn("kinds", expr("slice(kinds, skipped + 1, size(doc_words))"))
        .withColumn("width", least("length", lit(window)))
    )
    doc_template = zip_with("doc_words", "doc_kinds", _hash_token)
    return (
        _explode_windows(
            _explode_templates(aligned)
            .filter("level > 0")
            .withColumn("doc_template", doc_template)
        )
        .filter(_slice_window("template") == _slice_window("doc_template"))
        .select(
            *_ALIGNMENT_KEYS,
            expr("skipped + start AS start"),
            "width",
            _slice_window("words").alias("expected"),
            _slice_window("kinds").alias("kind"),
            _slice_window("doc_words").alias("found"),
        )
    )


def _find_consistent_tokens(hits: DataFrame) -> DataFrame:
    """The item `position`s that count as matched, and whether their value has `changed`."""
    tokens = (
        hits.withColumn("position", expr("sequence(start, start + width - 1)"))
        .select(
            *_ALIGNMENT_KEYS,
            expr("expected = found AS verbatim"),
            inline(arrays_zip("position", "kind", "expected", "found")),
        )
        .groupBy(*_ALIGNMENT_KEYS, "position", "kind", "expected", "found")
        .agg(bool_or("verbatim").alias("verbatim"))
    )

    def different(values: str, among: str) -> str:
        return f"size(array_distinct(transform(filter(tokens, t -> {among}), t -> {values})))"

    slots = "t.kind IS NOT NULL"
    names = "t.kind = '<name>'"
    fillings = "(t.expected, t.found)"
    consistent = (
        f"{different(fillings, slots)} = {different('t.expected', slots)}"
        f" AND {different(fillings, names)} = {different('t.found', names)}"
    )
    token = struct("position", "kind", "expected", "found", "verbatim")
    return (
        tokens.groupBy(*_ALIGNMENT_KEYS)
        .agg(collect_list(token).alias("tokens"))
        .withColumn("consistent", expr(consistent))
        .select(*_ALIGNMENT_KEYS, "consistent", inline("tokens"))
        .filter("consistent OR verbatim")
        .withColumn("changed", expr("expected <> found"))
    )
