"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
directory containing the ``documents`` and ``labels`` tables. Every stage except the last returns only
``DOCUMENT_COLUMNS``. All stages accept nulls in any column, duplicate rows and empty input, and process text of any
length without truncation.
"""

import argparse
import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karvan.llm import queries
from karvan.llm.jaccard_join import drop_near_duplicates
from karvan.llm.line_dedup import MIN_SITES, remove_boilerplate
from karvan.llm.mixing import mix_sources, repeat_documents
from karvan.llm.packing import assemble_sequences, pack_pieces
from karvan.llm.quality import QualityThresholds, evaluate_quality
from karvan.llm.shingles import Similarity
from karvan.llm.texts import has_min_words
from karvan.llm.tokens import tokenize_and_chunk
from karvan.runtime import build_session
from karvan.sources.files import Location
from karvan.sources.inputs import ParquetFolder
from karvan.sources.warehouse import Warehouse

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
QUALITY = QualityThresholds()
NEAR_COPIES = Similarity(shingle_words=5, percent=80)
ID_BYTES = 2


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is null, too short, too repetitive or mostly boilerplate.

    There is no maximum length. Duplicate rows and rows with a null ID are evaluated like any other row.
    """
    scored_df = evaluate_quality(
        docs, queries.train_line_model(spark, sf_dir), QUALITY, keep=DOCUMENT_COLUMNS
    )
    return scored_df.filter("kept").select(DOCUMENT_COLUMNS)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many sources, keeping each only in the first document that contains it.

    Documents that become too short are dropped. Every line is checked, regardless of document length. Rows with no
    removed lines pass through unchanged, even if they are null, empty or duplicates.
    """
    cleaned_df = remove_boilerplate(
        docs.select(DOCUMENT_COLUMNS), MIN_SITES, keep_first=True
    )
    is_changed = F.col("n_removed_lines") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    filtered_df = cleaned_df.filter(
        ~is_changed | has_min_words("text", QUALITY.min_words)
    )
    return filtered_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each cluster.

    Documents are linked at a Jaccard similarity threshold of 80% over all their five-word shingles. Duplicate rows
    are kept once, except that rows with no words or a null ID are always kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), NEAR_COPIES)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Copies keep their ``doc_id``.

    Text is never truncated, and documents with no words are dropped. A null source is treated as a separate source.
    """
    return repeat_documents(
        mix_sources(docs.select(DOCUMENT_COLUMNS), **queries.MIX)
    ).select(DOCUMENT_COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each document copy, with its 16-bit token ``ids``, ``sequence_id`` and ``offset``.

    Long text is split into as many chunks as needed. Null or empty text produces only the end token.
    """
    chunks_df = tokenize_and_chunk(
        docs, queries.get_tokenizer_path(), queries.SEQUENCE_TOKENS, id_bytes=ID_BYTES
    )
    return pack_pieces(chunks_df, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written to Parquet, counted and read back.

    Outputs are stored in ``warehouse_dir`` if given, otherwise in shared scratch space. A rerun against the same
    warehouse resumes after the last completed stage. It restarts from the beginning if an input file has changed, or
    from the first stage whose settings (including the tokenizer) have changed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    paths = map(ParquetFolder(spark, sf_dir).path, ("documents", "labels"))
    lineage = {path: Location(spark, path).listing_digest() for path in paths}
    docs = queries.read_table(spark, sf_dir, "documents")
    settings = _get_stage_settings()
    for name, stage in STAGES:
        table = warehouse.table(name)
        lineage = lineage | {"settings": repr(settings.get(name))}
        if table.version().notes.get("origin") != lineage:
            table.write_report(
                rows=table.replace(
                    stage(spark, docs, sf_dir), _count_rows, origin=lineage
                )
            )
        docs = table.read()
        lineage = lineage | {name: table.version().parts}
    return docs


def _get_stage_settings() -> dict[str, object]:
    """Return all settings that affect each stage's output, keyed by stage name."""
    tokenizer_hash = hashlib.sha256(
        Path(queries.get_tokenizer_path()).read_bytes()
    ).hexdigest()
    return {
        "quality_rules": QUALITY,
        "line_dedup": MIN_SITES,
        "jaccard_join": NEAR_COPIES,
        "mixing": queries.MIX,
        "packing": (tokenizer_hash, queries.SEQUENCE_TOKENS, ID_BYTES),
    }


def _count_rows(stored: DataFrame) -> int:
    return stored.count()


def main(arguments: list[str] | None = None) -> None:
    """Convert a folder's documents into padded training sequences. Interrupted runs can be resumed."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--warehouse", help="where to keep each stage's result for a restart"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    options = parser.parse_args(arguments)
    packed_df = run(build_session(), options.data, options.warehouse)
    assemble_sequences(
        packed_df, queries.SEQUENCE_TOKENS, id_bytes=ID_BYTES
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
