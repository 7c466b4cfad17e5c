"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions.columns import column
from lotwatch.llm.tables import DOCUMENTS
from tests.rows import make_df

# Column names that collide with the operators' temporary columns or require quoting.
COLLIDING_COLUMNS = (
    "row hash word bits count label digest fingerprint cell part weight rank host wrapper a.b x`y "
    "_hash _line _words _match _meets _ticket _sender _cuts _slice _before _source _own _overlap "
    "_host _wrapper _score _salt _salts _key_hash found _earlier _hits _keys _path _rule _listed "
    "_judged _page _shape _chosen key entry chunk words phrase place rows cost"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi tur en sha ber é ing ou pfa zu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_document_rows(texts: Iterable[str | None], first_id: int = 0) -> list[dict]:
    return [
        dict(doc_id=doc_id, text=text) for doc_id, text in enumerate(texts, first_id)
    ]


# Nulls, empty and very long texts, duplicate texts, and a fully duplicated row.
EDGE_CASE_ROWS = [
    *make_document_rows(
        [
            None,
            "",
            " \t\n",
            "word",
            "\U0001f697 \x00 É\xa0é",
            generate_text(-1, 70_000),
        ],
        -10,
    ),
    *[dict(doc_id=-20, text=generate_text(-2, 30), source="twice")] * 2,
    dict(doc_id=-21, text=generate_text(-2, 30)),
    dict(doc_id=None, text=generate_text(-3, 30)),
    dict(),
]


def documents(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return with_colliding_columns(make_df(spark, DOCUMENTS, *rows))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(2).withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    assert set(df.select(*map(column, COLLIDING_COLUMNS)).collect()) == {
        tuple(COLLIDING_COLUMNS)
    }
