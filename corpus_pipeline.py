"""Prepare raw documents for LLM training: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the output of the previous one. ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except tokenization preserves all input
columns, whatever their names. Null ids and metadata are treated as ordinary values, text is never
truncated, repeated rows count as exact duplicates, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from playmeter.llm.decontamination import drop_contaminated
from playmeter.llm.exact_copies import drop_exact_duplicates
from playmeter.llm.frames import stored
from playmeter.llm.near_copies import SimilarityConfig, drop_near_duplicates
from playmeter.llm.pieces import encode
from playmeter.llm.quality import co_train
from playmeter.llm.queries import read_table
from playmeter.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained classifier, including those with null or blank text."""
    return co_train(docs, read_table(spark, sf_dir, "labels")).drop_rejected(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, keep_largest=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents are linked at 80% similarity of their five-word shingles. Those without words are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, even if reordered. Documents without words never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify the round trip. Null text yields no tokens."""
    return encode(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_items),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` in order, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
