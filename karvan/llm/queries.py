"""Predefined queries that run each operator with its production settings on the tables in a directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError
from karvan.llm.clustering import summarize_clusters, cluster_vectors
from karvan.llm.embedding_dedup import find_near_duplicate_vectors
from karvan.llm.jaccard_join import find_near_duplicate_groups
from karvan.llm.language import fit_text_model, identify_languages
from karvan.llm.line_crf import LineCrf
from karvan.llm.line_dedup import remove_boilerplate
from karvan.llm.merkle import Manifest, compute_proof_digest
from karvan.llm.mixing import mix_sources, repeating_weights
from karvan.llm.packing import pack_pieces
from karvan.llm.quality import fit_line_model, evaluate_quality
from karvan.llm.sharding import ShardMapStore, assign_shards, record_bytes
from karvan.llm.shingles import Similarity
from karvan.llm.texts import word_count
from karvan.llm.tokens import tokenize_and_chunk
from karvan.llm.url_filter import UrlRule, apply_url_rules, create_rule_table, site_rule
from karvan.llm.warc import archive_pages, build_page_inventory, read_warc, write_warc
from karvan.runtime import materialize, new_scratch_path
from karvan.sources.files import Location
from karvan.sources.inputs import ParquetFolder

SMALL_TABLE_BYTES = 1 << 30
SHARDS = 40
SEQUENCE_TOKENS = 1024
TOKENIZER_NAME = "byte_bpe_50k.json"
NEAR_DUPLICATES = Similarity(shingle_words=3, percent=90)
COSINE_THRESHOLD = 0.95
CLUSTERING = {"clusters": 16, "dimensions": 64, "rounds": 3, "scale": 64, "seed": 1}
MIX = {
    "weights": repeating_weights(3, 1, 2),
    "volume": 1.5,
    "max_copies": 2,
    "stratum": "lang",
}

SITE_RULES = (
    site_rule("allow", "org/"),
    site_rule("block", "example.org/es/"),
    site_rule("block", "example.org/en/1"),
    site_rule("allow", "com/fr/"),
    site_rule("block", "com/de/"),
)
# URL patterns for gambling, adult and spam sites, ad servers, login forms and installers.
BLOCKED_PATTERNS = (
    *(
        "^bets^",
        "^betting^",
        "^casino^",
        "^porn^",
        "^xxx^",
        "||adult^",
        "-pills.",
        "||spam^",
    ),
    *("||ads^", "/wp-login.php", "^sessionid=", "/download/*.exe|"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if it is small and has too few files for the cores."""
    tables = ParquetFolder(spark, data_dir)
    parallelism = spark.sparkContext.defaultParallelism
    df = tables[name]
    if (
        Location(spark, tables.path(name)).total_bytes() < SMALL_TABLE_BYTES
        and 2 * len(df.inputFiles()) < parallelism
    ):
        return df.repartition(parallelism, df.columns[0])
    return df


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ConfigurationError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}"
        )
    return str(Path(tokenizer_dir, TOKENIZER_NAME))


def train_line_model(spark: SparkSession, data_dir: str) -> LineCrf:
    """Train the line-labelling CRF on a sample of the labelled documents."""
    return fit_line_model(
        read_table(spark, data_dir, "documents"),
        ParquetFolder(spark, data_dir)["labels"],
    )


def shard_documents(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Assign each document a ``shard``, one of 40 balanced by bytes, and a ``slot``, its position in that shard.

    ``size`` and ``text_crc32`` let readers validate a shard's records. Shard map versions are stored in ``map_dir``.
    ``grown_shard``, the shard after scaling to 41, is null because it depends on byte balancing and not just the key.
    """
    records_df = ParquetFolder(spark, data_dir)["documents"].select(
        "doc_id",
        record_bytes("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    store = ShardMapStore(spark, map_dir or new_scratch_path(spark, "shard-maps"))
    return assign_shards(
        materialize(records_df), SHARDS, store, size=F.col("size")
    ).select(
        *records_df.columns,
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to 150% with source weights cycling 3, 1, 2, and return the words ``taken`` per document.

    Each document is sampled at most twice, and language proportions are preserved as far as that cap allows.
    """
    docs_df = read_table(spark, data_dir, "documents")
    sizes_df = materialize(
        docs_df.select("doc_id", "source", "lang", word_count("text").alias("size"))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mixed_df = mix_sources(sizes_df, size=F.col("size"), **MIX)
    return mixed_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language from its text, markup and URL, using a text model trained on the documents."""
    model = fit_text_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources from each ``text``, and count them in ``n_removed_lines``."""
    return remove_boilerplate(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 1,024-token sequences, returning each chunk's position and a checksum of its ids."""
    chunks_df = tokenize_and_chunk(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(tokenizer_dir),
        SEQUENCE_TOKENS,
    )
    checksums_df = chunks_df.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(checksums_df, SEQUENCE_TOKENS)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL. A matching site ``rule`` takes precedence over a blocked ``pattern``."""
    block_rules = [UrlRule(pattern, pattern, "block") for pattern in BLOCKED_PATTERNS]
    df = apply_url_rules(
        ParquetFolder(spark, data_dir)["pages"],
        create_rule_table(spark, [*SITE_RULES, *block_rules]),
    )
    is_site_rule = F.col("priority") > 0
    return df.select(
        *("page_id", "host", "path"),
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word, symbol and repetition counts, content ratio, and whether it passes the filter."""
    return evaluate_quality(
        read_table(spark, data_dir, "documents"),
        train_line_model(spark, data_dir),
        keep=["doc_id"],
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 90% Jaccard similarity on three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATES
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group, linking pairs with a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(
        ParquetFolder(spark, data_dir)["embeddings"], COSINE_THRESHOLD
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid vector to one of 16 clusters, with its distance, the inertias and its centroid's digest."""
    centroids, assignments_df = cluster_vectors(
        ParquetFolder(spark, data_dir)["embeddings"], **CLUSTERING
    )
    enriched_df = assignments_df.join(
        F.broadcast(summarize_clusters(centroids, assignments_df)), "cluster"
    )
    return enriched_df.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages under ``archive``, export the records to ``warc``, and return an inventory of those files."""
    output_dir = output_dir or new_scratch_path(spark, "crawl")
    archive = archive_pages(
        ParquetFolder(spark, data_dir)["pages"], f"{output_dir}/archive"
    )
    write_warc(archive.records(), f"{output_dir}/warc")
    return build_page_inventory(read_warc(spark, f"{output_dir}/warc"))


def verified_copy(
    original_df: DataFrame, copy_df: DataFrame, manifest_dir: str | None = None
) -> DataFrame:
    """Build a manifest of ``original_df`` and verify each document's row in ``copy_df`` against its Merkle proof."""
    manifest = Manifest.build(
        original_df,
        manifest_dir or new_scratch_path(original_df.sparkSession, "manifest"),
    )
    digest = compute_proof_digest("proof").alias("proof_sha256")
    return manifest.verify(copy_df).select(
        "doc_id", "leaf", "subroot", "root", digest, "folded_root", "verified"
    )
