"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinkslip.llm.tables import DOCUMENTS
from tests.support import create_df

# Names that the operators use for intermediate and output columns, plus one that needs quoting.
CLASHING_NAMES = """row copy key range place size count score rejected fingerprint component_id doc item seeds col
digest canonical block sha1 original page tokens position verdict secrets _key _part _once a.b""".split()


def generate_vocabulary(size: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdeéfghiklmnoprstu", k=rng.randint(3, 11)))
        for _ in range(size)
    ]


_WORDS = generate_vocabulary(3000)


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(_WORDS, k=num_words))


def add_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang])`` rows, with extra columns to expose name collisions."""
    return add_clashing_columns(create_df(spark, DOCUMENTS.schema, rows))
