"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve their input columns, including
any extras. Filtering is by ``doc_id``: rows with the same id, or with a null id, are kept or dropped together.
Null text is treated as empty, long text is never truncated, and every stage accepts an empty DataFrame.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinkslip.llm import queries
from pinkslip.llm.decontamination import detect_contamination
from pinkslip.llm.secret_scan import redact_secrets
from pinkslip.llm.selection import keep_group_representatives, exclude_documents
from pinkslip.llm.simhash import near_duplicates
from pinkslip.llm.tables import BENCHMARK, DOCUMENTS
from pinkslip.llm.toxicity import classify_toxicity
from pinkslip.scaling.reuse import stage_as_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    classified_df = classify_toxicity(
        docs, queries.training_labels(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )
    return exclude_documents(docs, classified_df.filter("rejected"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the smallest id in each near-duplicate cluster."""
    return keep_group_representatives(
        docs, near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return exclude_documents(
        docs,
        detect_contamination(docs, BENCHMARK.read(spark, sf_dir)).filter(
            "contaminated"
        ),
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for rows whose text changed."""
    redacted_df = redact_secrets(docs.select(F.struct("*").alias("row"), "text"))
    n_chars = F.when(F.col("text") != F.col("row.text"), F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return redacted_df.select(updated_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared folder."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on the data folder given on the command line and write the result as Parquet."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
