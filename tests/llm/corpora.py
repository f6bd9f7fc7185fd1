"""Small test corpora and pure-Python text helpers. All text is synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()

# Column names that collide with those the operators create.
CONFLICTING_COLUMNS = (
    "text_key score kept group_size hash content word bits row place found ids count key node "
    "label verdict notices summary toxic size"
).split()


def generate_text(seed, n_words, syllables=SYLLABLES):
    """Generate random text with about ten words per sentence."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_random_words(text, seed, n_replacements):
    """Replace up to n_replacements randomly chosen words with random tokens."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), min(n_replacements, len(words))):
        words[index] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


def split_words(text):
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (None, "A row without an ID."),
    (None, None),
    (904, "The same row twice."),
    (904, "The same row twice."),
    (905, "One ID."),
    (905, "Two texts."),
    (-906, "Ünïcödé İ ß 漢字 🙂 \x00 no break"),
    (907, generate_text("long", 120_000)),
    (908, "a" * 100_000),
]


def make_documents_df(spark, rows):
    """Build a three-partition DataFrame from (ID, text) rows, adding null metadata and conflicting columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    metadata_types = {"lang": "string", "source": "string", "n_chars": "bigint"}
    extra_columns = {
        name: lit(None).cast(data_type) for name, data_type in metadata_types.items()
    }
    extra_columns |= {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(table).repartition(3, "doc_id").withColumns(extra_columns)
    )
