"""Ready-made plans over a folder of tables: each takes the session and the
folder, applies one operator to a whole table and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import (
    byte_tokens,
    clustering,
    decontaminate,
    host_rules,
    licenses,
    line_dedup,
    mixing,
    passage_dedup,
    privacy,
    quality,
    shingle_join,
    substring_dedup,
    whitening,
)
from tillstar.llm.vectors import whole_vectors

GOOD_SCORE = 0.7
#: How often the mix may show a document of a small source on average.
MAX_REPEATS = 1.25


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality model, fitted without the quarter of documents that is held
    out to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return quality.fit_quality(docs, labels.where(~held_out))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: its score, the verdict at ``GOOD_SCORE`` and
    whether its label was kept from the model."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_model(docs, table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, model).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that copy an earlier line of the
    corpus, exactly or but for one word, and how many lines that took out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingle sets have a Jaccard
    similarity of at least 0.85, each named by its smallest document."""
    return shingle_join.shingle_groups(table(spark, tables_dir, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, also with other numbers or names."""
    return decontaminate.leaked_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A corpus-sized training mix whose smaller sources weigh as much more as
    ``MAX_REPEATS`` allows: one row for each time a document is drawn."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, max_repeats=MAX_REPEATS).drop("text")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(table(spark, tables_dir, "documents"))


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether the rules for it and its
    host keep it."""
    return host_rules.apply_host_rules(table(spark, tables_dir, "documents"))


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a fingerprint of the
    pattern matches, and all spans as ``kind:start:end``."""
    found = privacy.find_private_spans(table(spark, tables_dir, "documents").select("doc_id", "text"))
    written = "array_join(transform({0}, x -> concat_ws(':', x.kind, x.`start`, x.`end`)), ',')"
    base = "filter(spans, x -> x.kind NOT IN ('generalise', 'remove'))"
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(spans, x -> x.kind = '{k}')) AS bigint)").alias(f"n_{k}")
                    for k in privacy.KINDS),
        F.sha2(F.expr(written.format(base)), 256).alias("base_sha256"), F.expr(written.format("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stretch of a document whose passages of 50 words also occur
    elsewhere in the corpus."""
    return passage_dedup.repeated_passages(table(spark, tables_dir, "documents"))


def without_repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without 20-word passages that occur
    earlier in the corpus, as word counts and a fingerprint of the text."""
    kept = substring_dedup.remove_repeated_substrings(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def byte_tokens_round_trip(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every document as byte-level BPE ids and back: fingerprints of the ids
    and of the text that they decode to. ``ranks_path`` names the vocabulary
    file, by default the 50,000 entries in the folder ``TOKENIZER_DIR``."""
    ranks = byte_tokens.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_tokens.encode_texts(table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    decoded = byte_tokens.decode_tokens(encoded.drop("text"), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding in the eight strongest components, scaled to variance
    one. ``deviation`` is null where the exact number does not fit a long."""
    vectors = whole_vectors(table(spark, tables_dir, "embeddings"), shift=100_000)
    model = whitening.fit_whitening(vectors)
    rows = whitening.whiten(vectors, model)
    error = whitening.identity_error(rows, len(model.variances))
    deviation = whitening.squared_deviation("x", model).try_cast("bigint")
    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    return (rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
                    "deviation", "whitened", explained[F.col("at")].alias("explained"),
                    F.lit(error).alias("identity_error")))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the embeddings with 64 entries: the distance of each to
    its centroid, the sums of distances and a fingerprint of the centroid."""
    vectors = whole_vectors(table(spark, tables_dir, "embeddings"), size=64)
    found = clustering.with_inertia(clustering.cluster_vectors(vectors))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
