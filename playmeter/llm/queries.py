"""Full-table corpus queries. Each takes a SparkSession and a directory of Parquet tables."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmeter.llm import pieces
from playmeter.llm.decontamination import summarize_contamination
from playmeter.llm.exact_copies import find_exact_duplicates
from playmeter.llm.licences import scan_licences, train_licence_model
from playmeter.llm.near_copies import SimilarityConfig, find_near_duplicates
from playmeter.llm.personal_data import RECOGNIZERS, find_personal_data
from playmeter.llm.quality import co_train
from playmeter.llm.substrings import remove_repeated_substrings
from playmeter.llm.warc_reader import read_warc
from playmeter.llm.warc_writer import RECORD_ID_PATTERN, write_warc
from playmeter.sources.files import create_scratch_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licence families in each document."""
    docs = read_table(spark, sf_dir, "documents")
    return scan_licences(docs, train_licence_model(docs))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    return summarize_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model co-trained on labelled and unlabelled documents."""
    docs = read_table(spark, sf_dir, "documents")
    return co_train(docs, read_table(spark, sf_dir, "labels")).score(docs)


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 35-word sequences and return a digest of each document's remaining text."""
    cleaned = remove_repeated_substrings(
        read_table(spark, sf_dir, "documents"), window=35
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("kept_text", 256).alias("kept_sha256"),
        "removed",
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, with the largest id as the one to keep."""
    return find_exact_duplicates(
        read_table(spark, sf_dir, "documents"), keep_largest=True
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a connected component, linking pairs that share 85% of their three-word shingles."""
    return find_near_duplicates(
        read_table(spark, sf_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )


def sentencepiece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and report whether they decode to the original text."""
    return pieces.encode(read_table(spark, sf_dir, "documents"))


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List all PII spans in each document, with counts and a digest for the high-confidence kinds."""
    high_confidence_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and summarize each record.

    Size and digest are computed from the payload for responses. Revisits have no payload, so their headers are used.
    """
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    write_warc(
        read_table(spark, sf_dir, "pages"),
        archive_dir,
        datetime.now(UTC),
        min_revisit_bytes=100,
    )
    headers = F.col("headers")
    is_response = headers["warc-type"] == "response"

    def extract_long(text: Column, pattern: str) -> Column:
        return F.regexp_extract(text, pattern, 1).try_cast("long")

    declared_bytes = extract_long(F.col("http_head"), "Content-Length: ([0-9]+)")
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return read_warc(spark, archive_dir).select(
        extract_long(headers["warc-record-id"], RECORD_ID_PATTERN).alias("page_id"),
        F.when(is_response, F.length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        F.when(is_response, F.sha2("payload", 256))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        extract_long(headers["warc-refers-to"], RECORD_ID_PATTERN).alias("refers_to"),
    )
