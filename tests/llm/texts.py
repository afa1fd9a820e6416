"""Builders for small test corpora. All texts, including the malformed ones, are synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ma mi mu na ni nu ta",
    "bb": "sch ber ung ein lich ver gen tz ö",
    "cc": "жи ла ро ны ско при ве да",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "12 345 !?",
    "\x00\x00 nul \x00",
    "ΟΔΟΣ İstanbul e\u0301 ǅ ﬁ 각 \u1100\u1161\u11a8",
    "清酒🎉 no\u00a0break \u2003 wide\u3000\n\u0085 \x1c end",
    "a\r\nb\r\na\r\n\n\na\nb",
    "It's <|endoftext|><|startoftext|> <|ENDOFTEXT|> we'll...'s   two  spaces ",
]


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    rng = random.Random(f"{seed}")
    syllables = SYLLABLES[language].split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [20, 1, 2, 1])[0] for word in words
    )


def replace_words(text: str, *positions: int, mark: str = "new") -> str:
    """Replace each word at ``positions`` with ``mark`` followed by the word's index."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def table(spark: SparkSession, rows, schema_ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(2)


def make_documents(spark: SparkSession, texts, doc_ids=None) -> DataFrame:
    return table(
        spark, zip(doc_ids or range(len(texts)), texts), "doc_id long, text string"
    )


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names, lit("clash")))


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
