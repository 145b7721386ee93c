"""Small synthetic corpora and helpers for testing the text operators."""

import random
import re
import string
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from frostline.llm.expressions import WORD
from frostline.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tests.support import create_arrow_table, create_df

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  Two\twords\n",
    "ÉCOLE école \u00a0 🚚 x\u2028y \x00 \x1c",
    "x" * 5000,
]


def words_of(text):
    """Tokenize text into words, lowercasing ASCII letters only."""
    return re.findall(WORD, (text or "").translate(_ASCII_LOWER))


def generate_words(seed, count, vocab_size=5000):
    """Generate `count` alphabetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(count))
    return [
        "w" + str(n).translate(str.maketrans(string.digits, "aeioulmnrs"))
        for n in word_ids
    ]


def generate_text(seed, count):
    return " ".join(generate_words(seed, count))


def apply_random_edits(words, n_edits, seed):
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        new_word = f"edit{rng.randrange(10**9)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [], [new_word, words[index]]]
        )
    return words


def make_document_rows(texts):
    """Yield rows from (id, text[, lang[, source]]) tuples or plain texts, whose id is their index."""
    for index, text in enumerate(texts):
        fields = text if isinstance(text, tuple) else (index, text)
        yield (*fields, *("en", "src0")[len(fields) - 2 :], len(fields[1] or ""))


def create_documents_df(spark, texts, n_partitions=3):
    return create_df(spark, DOCUMENTS, list(make_document_rows(texts))).repartition(
        n_partitions
    )


def write_corpus(data_dir, texts, labels=(), benchmark=()):
    """Write the documents, labels and benchmark tables to `data_dir` and return its path."""
    tables = {
        DOCUMENTS: list(make_document_rows(texts)),
        LABELS: labels,
        BENCHMARK: benchmark,
    }
    for table, rows in tables.items():
        pq.write_table(create_arrow_table(table, rows), table.path(data_dir))
    return str(data_dir)


def read_document_texts(data_dir):
    """Return a mapping of document id to text for the documents in `data_dir`."""
    table = pq.read_table(DOCUMENTS.path(data_dir)).to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


def query_documents(data_dir, sql):
    """Run a DuckDB query on the documents table and return rows as dicts ordered by `doc_id`."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{DOCUMENTS.path(data_dir)}'"
        )
        ids = [str(doc_id) for doc_id in read_document_texts(data_dir)]
        checksums = ", ".join(f"'{text}': {zlib.crc32(text.encode())}" for text in ids)
        connection.execute(f"CREATE MACRO crc32(text) AS (MAP {{{checksums}}})[text]")
        return pa.table(connection.sql(f"FROM ({sql}) ORDER BY doc_id")).to_pylist()
