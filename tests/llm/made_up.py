"""Test data for the corpus operators. All texts are synthetic, including the toxic ones."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

from caseload.llm.batches import arrow_schema
from caseload.operators.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "É é nbsp em \x1c\x85 \x00nul",
    "日本語のテキスト😀 𝔘𝔫𝔦 ▁marked",
    "x" * 70_000,
    "la " * 5_000,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower_case: bool = False) -> list[str]:
    text = (text or "").translate(_ASCII_LOWER if lower_case else {})
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def random_words(
    rng: random.Random, n_words: int, letters: str = "abdeiklmnorstu"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 2))
    return words


def make_df(spark, rows, schema: str = "doc_id long, text string"):
    column_names = arrow_schema(schema).names
    return create_local_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def write_corpus(output_dir, **tables) -> str:
    """Write the corpus tables as Parquet from row tuples. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = arrow_schema(ddl)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
