"""Build small test corpora. All texts are synthetic."""

import random
import re
from itertools import combinations

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that operators use internally or that need quoting.
CONFLICTING_COLUMNS = """
    _0 _1 a.b shard bucket size digest key keys start words tokens kinds template level width window
    shingles version home cell count label rank rest links ruling part turns length match
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Zoë  naïve\r\n字 \N{GRINNING FACE}",
    "a\N{NO-BREAK SPACE}b \0",
]


def table(spark, rows, **column_types):
    """Create a DataFrame from tuples, with an extra column for each name in CONFLICTING_COLUMNS."""
    schema = pa.schema(column_types)
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(column_types, row)) for row in rows], schema)
    )
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def assert_extra_columns_preserved(result_df):
    rows = result_df.toDF(
        *(name.replace(".", "_") for name in result_df.columns)
    ).collect()
    assert all(
        row[name.replace(".", "_")] == "extra"
        for row in rows
        for name in CONFLICTING_COLUMNS
    )


def generate_words(rng, count, vocabulary=5000):
    """Generate random words containing only letters."""
    digits_to_letters = str.maketrans("0123456789", "bcdfghjklm")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(count)
    ]


def apply_random_edits(rng, words, num_edits, vocabulary=5000):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2), vocabulary
        )
    return words


def generate_near_duplicates(seed, count=260):
    """Generate near-duplicate documents using small random edits. A third share one base text."""
    rng = random.Random(seed)
    word_lists = [
        generate_words(rng, length) for length in (90, 1, 3, 6, 25, 60, 60, 200, 400)
    ]
    while len(word_lists) < count:
        base_words = (
            word_lists[0] if len(word_lists) % 3 == 0 else rng.choice(word_lists[1:])
        )
        word_lists.append(
            apply_random_edits(
                rng, base_words, rng.randrange(5), vocabulary=rng.choice([3, 5000])
            )
        )
    long_doc = generate_words(rng, 60_000)
    texts = [
        rng.choice([" ", "\n "]).join(words)
        for words in [*word_lists, long_doc, long_doc[500:]]
    ]
    texts += [texts[5].upper(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def get_shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_components(rows, width, threshold_percent):
    """Compare all pairs and return (doc_id, shingle count, smallest connected id, link count) rows."""
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    labels, link_counts = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted((labels[a], labels[b]))
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return sorted(
        (key, len(shingles[key]), labels[key], link_counts[key]) for key in shingles
    )
