"""Helpers for small test corpora. All texts, addresses and identifiers in these tests are synthetic."""

import hashlib
import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marksdue.runtime import create_small_df
from marksdue.specs import build_spec_sql

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï\xa0çödé 漢字 😀\x00x \x1c y",
    "ha " * 400,
]


def fold(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(num_words))


def word(word_id):
    return "".join(
        "ba de ki lo mu na pé ri so tu".split()[int(digit)] for digit in str(word_id)
    )


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"{word(seed)}-{word(i)}"
    return " ".join(words)


def documents(spark, texts):
    return create_small_df(spark, enumerate(texts), "doc_id bigint, text string")


def write_corpus(data_dir, **tables):
    """Write every corpus table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def run_spec(data_dir, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(build_spec_sql(name)).to_arrow_table()
