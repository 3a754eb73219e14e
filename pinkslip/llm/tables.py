"""Input table definitions for the training corpus in a data directory."""

from pyspark.sql.types import ArrayType

from pinkslip.schemas import INT, LONG, DOUBLE, STRING, build_schema
from pinkslip.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    build_schema(doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG),
)
LABELS = InputTable("labels", build_schema(doc_id=LONG, quality=INT, toxic=INT))
BENCHMARK = InputTable("benchmark", build_schema(item_id=LONG, text=STRING))
PAGES = InputTable("pages", build_schema(page_id=LONG, url=STRING, html=STRING))

# Embeddings stored as float are upcast to double on read.
EMBEDDINGS = InputTable(
    "embeddings", build_schema(vec_id=LONG, embedding=ArrayType(DOUBLE))
)
