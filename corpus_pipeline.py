"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate, redact and mix.

Each stage takes ``(spark, docs, data_dir)`` and processes all of ``docs``; ``data_dir`` supplies labels and
benchmark items. All columns pass through. Null and empty texts are never treated as duplicates and contain nothing
to remove, very long texts are evaluated without truncation, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hpcledger.llm.decontamination import Benchmark
from hpcledger.llm.minhash import drop_near_duplicates
from hpcledger.llm.mixing import mix_documents
from hpcledger.llm.pii import fit_span_model, made_up_examples, redact
from hpcledger.llm.queries import TRAINING_MIXTURE, fit_quality_classifier
from hpcledger.llm.tables import read_table, materialise_parquet
from hpcledger.operators.keyed import make_unique_column_name
from hpcledger.runtime import (
    build_session,
    exists,
    make_unique_folder_path,
    glob_relative_paths,
)


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents the quality classifier rejects. Null and empty texts are kept if most labels are positive."""
    return fit_quality_classifier(spark, data_dir).drop_rejected(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop contaminated documents, in which at least 5% of the words come from benchmark items."""
    return Benchmark(read_table(spark, data_dir, "benchmark")).drop_contaminated(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders, and update ``n_chars`` where redaction changes the text length."""
    old_length_col = make_unique_column_name(docs, "old_length")
    redacted = redact(
        docs.withColumn(old_length_col, F.length("text")),
        fit_span_model(made_up_examples(spark)),
    )
    if "n_chars" in docs.columns:
        length_changed = F.length("text") != F.col(old_length_col)
        redacted = redacted.withColumn(
            "n_chars",
            F.when(length_changed, F.length("text")).otherwise(F.col("n_chars")),
        )
    return redacted.drop(old_length_col)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target.

    A new ``copy`` column numbers the repeats. Underscores are added to its name if that column already exists.
    """
    return mix_documents(
        docs, TRAINING_MIXTURE, copy_column=make_unique_column_name(docs, "copy")
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
]


def run(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, checkpointing each result as Parquet in a shared folder.

    A new folder is used by default. Pass the ``work_dir`` of an interrupted run to resume it: completed stages are
    reused unless an input file has changed. Each attempt writes to a unique path, so nothing is overwritten.
    """
    run_dir = (
        f"{work_dir}/inputs-{_input_fingerprint(spark, data_dir)}"
        if work_dir
        else make_unique_folder_path(spark, "corpus")
    )
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        if success_markers := glob_relative_paths(spark, run_dir, f"{name}-*/_SUCCESS"):
            docs = spark.read.parquet(
                f"{run_dir}/{min(success_markers).removesuffix('/_SUCCESS')}"
            )
        else:
            docs = materialise_parquet(
                stage(spark, docs, data_dir),
                make_unique_folder_path(spark, name, run_dir),
            )
    return docs


def _input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Return a hash of the paths, sizes and modification times of the input files."""
    fingerprint = F.hex(
        F.bit_xor(F.xxhash64("file_path", "file_size", "file_modification_time"))
    )
    table_names = [
        name
        for name in ("documents", "labels", "benchmark")
        if exists(spark, f"{data_dir}/{name}.parquet")
    ]
    metadata_dfs = [
        read_table(spark, data_dir, name).select("_metadata").select("_metadata.*")
        for name in table_names
    ]
    return "-".join(
        str(df.dropDuplicates(["file_path"]).agg(fingerprint).first()[0])
        for df in metadata_dfs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mix")
    parser.add_argument(
        "--work-dir",
        help="a shared folder for the stages' results; name it again to resume a run",
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir, work_dir=args.work_dir).write.parquet(
        args.output
    )
