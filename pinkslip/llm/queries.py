"""Queries that run each operator with its production settings on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinkslip.llm import search, urls, warc, warc_writer
from pinkslip.llm.decontamination import detect_contamination
from pinkslip.llm.licences import scan_licences
from pinkslip.llm.packing import pack_best_fit
from pinkslip.llm.secret_scan import HIGH_ENTROPY_KIND, scan_secrets
from pinkslip.llm.sharding import assign_shards
from pinkslip.llm.simhash import near_duplicates
from pinkslip.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from pinkslip.llm.tokens import tokenize_and_split
from pinkslip.llm.toxicity import classify_toxicity
from pinkslip.llm.url_rules import classify_urls, mine_rules
from pinkslip.scaling.joins import join_lookup
from pinkslip.scaling.reuse import checkpoint_reliably, unique_scratch_path

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

QUANTIZATION_SCALE = 256
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

TOXICITY_THRESHOLD = 0.3

LISTED_URLS = (
    urls.CuratedRule(urls.BLOCK, "net", "/"),
    urls.CuratedRule(urls.ALLOW, "example.net", "/en/"),
    urls.CuratedRule(urls.BLOCK, "example.com", "/de/"),
    urls.CuratedRule(urls.ALLOW, "org", "/fr/"),
)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and return each page's record metadata as read back."""
    scratch_dir = unique_scratch_path(spark, "archives")
    warc_writer.write_archives(PAGES.read(spark, data_dir), f"{scratch_dir}/whole")
    manifest = warc.normalize_archives(
        spark, f"{scratch_dir}/whole", f"{scratch_dir}/seekable"
    )
    if failure := manifest.filter(F.col("error").isNotNull()).first():
        raise OSError(f"{failure.source}: {failure.error}")
    records = warc.read_records(
        warc.read_index(spark, f"{scratch_dir}/seekable"), f"{scratch_dir}/seekable"
    )
    payload_stats = F.struct(
        F.octet_length("payload").cast("long").alias("bytes"),
        F.sha1("payload").alias("sha1"),
    )
    headers = (
        F.col("headers")[f"warc-{name}"].alias(name)
        for name in ("type", "record-id", "refers-to")
    )
    metadata = checkpoint_reliably(
        records.select(*headers, payload_stats.alias("stored"))
    )

    referenced_ids = (
        metadata.select(F.col("refers-to").alias("record-id")).dropna().distinct()
    )
    originals = (
        metadata.join(referenced_ids, "record-id")
        .select("record-id", "stored")
        .distinct()
    )
    revisits = metadata.filter(F.col("refers-to").isNotNull()).drop("stored")
    resolved = join_lookup(
        revisits,
        checkpoint_reliably(originals.toDF("refers-to", "stored")),
        ["refers-to"],
        "left",
    )
    return resolved.unionByName(metadata.filter(F.col("refers-to").isNull())).select(
        warc_writer.extract_page_id(F.col("record-id")).alias("page_id"),
        F.col("stored.bytes").alias("payload_bytes"),
        warc_writer.sha1_hex_to_base32(F.col("stored.sha1")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        warc_writer.extract_page_id(F.col("refers-to")).alias("refers_to"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum. Shards are balanced by row count."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES
    doc_stats = DOCUMENTS.read(spark, data_dir).select(
        "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(doc_stats, "doc_id", NUM_SHARDS).select(
        *doc_stats.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = near_duplicates(
        DOCUMENTS.read(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding by quantized inner product, excluding itself."""
    vector = search.quantize(F.col("embedding"), QUANTIZATION_SCALE).alias("vector")
    vectors = EMBEDDINGS.read(spark, data_dir).select("vec_id", vector)
    return search.top_k(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        NUM_NEIGHBOURS,
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack the documents, returning each piece's sequence, offset and token id checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    return pack_best_fit(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; see :func:`pack_documents`."""
    return pack_documents(DOCUMENTS.read(spark, data_dir))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licences and notices it contains."""
    return scan_licences(DOCUMENTS.read(spark, data_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's secrets: counts by kind, spans, and a digest of the fixed-pattern spans."""

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        F.sha2(
            format_spans(
                F.filter("secrets", lambda span: span["kind"] != HIGH_ENTROPY_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        count_secrets(HIGH_ENTROPY_KIND),
        F.array_max("secrets.bits").alias("max_guess_bits"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item, coverage and tile count."""
    contamination = detect_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return contamination.withColumn(
        "tiles", F.coalesce(F.array_size("tiles"), F.lit(0))
    )


def label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each page's ``url`` and its ``verdict`` label, which is null if unknown.

    A page is labelled as blocked if its host contains an unwanted topic, or if its document, whose id ends the URL
    path, is labelled toxic or low quality. The curated list is not used: it is policy and should not be generalised.
    """
    url = F.col("url")
    doc_id = (
        F.regexp_extract(urls.extract_path(url), r"/(\d+)\D*$", 1)
        .try_cast("long")
        .alias("doc_id")
    )
    is_unwanted = F.bool_or((F.col("toxic") == 1) | (F.col("quality") == 0)).alias(
        "is_unwanted"
    )
    doc_labels = checkpoint_reliably(labels.groupBy("doc_id").agg(is_unwanted))
    verdict = F.when(
        urls.host_contains_topic(url) | F.col("is_unwanted"), urls.BLOCK
    ).when(~F.col("is_unwanted"), urls.ALLOW)
    return join_lookup(
        pages.select(url, doc_id), doc_labels, ["doc_id"], "left"
    ).select(url, verdict.alias("verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the curated list, falling back to rules mined from the labelled pages."""
    pages = PAGES.read(spark, data_dir)
    return classify_urls(
        pages, mine_rules(label_urls(pages, LABELS.read(spark, data_dir))), LISTED_URLS
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels. A fixed quarter is held out to evaluate the classifier."""
    return LABELS.read(spark, data_dir).filter(~_is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, with predictions at the global and per-language thresholds."""
    scored = classify_toxicity(
        DOCUMENTS.read(spark, data_dir),
        training_labels(spark, data_dir),
        TOXICITY_THRESHOLD,
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )
