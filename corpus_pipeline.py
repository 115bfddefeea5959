"""A five-stage `acuity.llm` pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. Its result is materialized
before the next stage reads it. All stages accept texts of any length and return empty output for empty input, and
all but the last pass extra columns through regardless of name. Stages that run Python UDFs reduce the session's
Arrow batch size to bound executor memory, and `run` restores it.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from acuity.llm import line_dedup, near_dedup, packing, secret_scan, site_quality
from acuity.llm.arrays import batch_size_restored, use_small_batches
from acuity.llm.queries import BYTE_BPE_FILE, DOCUMENT_SITES
from acuity.llm.storage import TableStore
from acuity.llm.tokens import vocabulary_path
from acuity.session import build_session
from acuity.sources.files import exists
from acuity.sources.tables import read_with_inferred_schema


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality based on their text and site.

    Null or blank texts are dropped, and documents exactly at the threshold are kept. Duplicates get the same result.
    """
    use_small_batches(spark)
    return site_quality.keep_good_documents(
        docs, read_with_inferred_schema(spark, sf_dir, "labels"), DOCUMENT_SITES
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping each in the first document that contains it. Drop documents with no content left.

    Null or empty texts and rows with a null ID are unchanged. Rows with the same ID are treated as one document.
    """
    return line_dedup.drop_duplicate_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linking documents that share 80% of their five-word shingles.

    Documents are compared both before and after line deduplication. Each cluster keeps a single row, with the smallest
    ID. Texts with no words and rows with a null ID are never treated as duplicates.
    """
    use_small_batches(spark)
    return near_dedup.drop_near_duplicates(
        docs, originals=read_with_inferred_schema(spark, sf_dir, "documents")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder. All rows are kept, and null texts remain null."""
    use_small_batches(spark)
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs of each document chunk and its position in the packed 2,048-token sequences.

    A null or empty text produces only the end token. All rows are packed, regardless of ID.
    """
    use_small_batches(spark)
    chunks = packing.split_into_pieces(docs, vocabulary_path(BYTE_BPE_FILE))
    return packing.assign_pieces_to_sequences(chunks).selectExpr(
        "*", "crc32(ids) AS ids_crc32"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", drop_shared_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed chunks."""
    store = TableStore.lasting(spark, "corpus-pipeline")
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    with batch_size_restored(spark):
        for name, stage in STAGES:
            docs = store.put(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--local-cores",
        type=int,
        metavar="N",
        help="run on this machine instead of a cluster",
    )
    args = parser.parse_args()
    spark = build_session(args.local_cores)
    if exists(spark, args.output):
        parser.error(f"{args.output} already exists")
    packing.assemble_sequences(run(spark, args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
