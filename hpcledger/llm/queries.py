"""Predefined corpus jobs, each applying one operator to a full table in a data directory."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hpcledger.llm.backoff import score_documents
from hpcledger.llm.clustering import cluster_vectors
from hpcledger.llm.decontamination import Benchmark
from hpcledger.llm.embedding_dedup import find_near_duplicate_vectors
from hpcledger.llm.licenses import scan_licenses
from hpcledger.llm.minhash import MinHash, find_near_duplicate_groups
from hpcledger.llm.mixing import Mixture, plan_mix
from hpcledger.llm.pii import fit_span_model, made_up_examples, with_personal_spans
from hpcledger.llm.quality import QualityClassifier
from hpcledger.llm.repeats import with_repeated_passages
from hpcledger.llm.tables import read_table

TRAINING_MIXTURE = Mixture(weights=(3, 1, 2), budget=1.5, max_epochs=2)


def read_reference_sql(name: str) -> str:
    """Read ``<name>.sql``, the brute-force DuckDB reference query for the job of that name."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the one-third holdout split used to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit the classifier on the labelled documents in ``data_dir``, excluding the holdout split."""
    labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return QualityClassifier(read_table(spark, data_dir, "documents"), labels_df)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the training mixture takes from each document."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIXTURE)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the format-validated ones."""

    def serialise_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_validated(kind: str) -> Column:
        return (
            F.size(F.filter(validated_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    spans_df = with_personal_spans(
        read_table(spark, data_dir, "documents"),
        fit_span_model(made_up_examples(spark)),
    )
    validated_spans = F.filter("spans", lambda span: span["proven"])
    return spans_df.select(
        "doc_id",
        *[count_validated(kind) for kind in ("email", "ip", "card", "phone")],
        F.sha2(serialise_spans(validated_spans), 256).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model built from all the other documents."""
    return score_documents(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items and whether it counts as contaminated."""
    overlap_df = Benchmark(read_table(spark, data_dir, "benchmark")).overlap(
        read_table(spark, data_dir, "documents")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scores_df = fit_quality_classifier(spark, data_dir).classify(
        read_table(spark, data_dir, "documents")
    )
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document names or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents")).withColumn(
        "licenses", F.array_join("licenses", ",")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, at a cosine similarity threshold of 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), label_column="label"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's k-means cluster (k=16, three iterations), with inertias and a digest of the centroid."""
    clustering = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    (inertia,) = clustering.members.agg(F.sum("distance")).first()
    clusters_df = clustering.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(inertia).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    enriched_df = clustering.members.join(F.broadcast(clusters_df), "cluster")
    return enriched_df.select("vec_id", "cluster", "distance", *clusters_df.columns[1:])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document repeats earlier passages of at least 100 bytes, and a digest of the rest."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return with_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
