"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input columns. Nulls in columns other than ``doc_id`` and ``text`` pass through, null text is treated
as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitgraph.llm.decontamination import find_benchmark_copies
from transitgraph.llm.jaccard_join import drop_near_duplicates
from transitgraph.llm.line_dedup import remove_repeated_runs
from transitgraph.llm.minhash import JaccardSettings
from transitgraph.llm.queries import (
    BOILERPLATE_COPIES,
    MIN_QUALITY,
    packed,
    read_table,
    train_and_score_quality,
)
from transitgraph.sources.scratch import materialize, stage


def _alias_unused_columns(docs: DataFrame) -> DataFrame:
    """Alias pass-through columns by position so that stage outputs with the same name cannot overwrite them."""
    used_cols = ("doc_id", "text", "n_chars")
    return docs.toDF(
        *[
            name if name.lower() in used_cols else f"other{i}"
            for i, name in enumerate(docs.columns)
        ]
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``. Keep all rows if there are no labels."""
    scored_df = train_and_score_quality(
        _alias_unused_columns(docs), read_table(spark, sf_dir, "labels")
    )
    return (
        scored_df.filter(F.col("score") >= MIN_QUALITY)
        .drop("score")
        .toDF(*docs.columns)
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line runs and boilerplate, update ``n_chars`` and drop documents with no lines left.

    Near duplicates retain the lines shared with their original so that the next stage can detect and drop them.
    """
    is_changed = F.size("removed_lines") > 0
    cleaned_df = remove_repeated_runs(
        _alias_unused_columns(docs),
        drop_emptied=True,
        boilerplate_copies=BOILERPLATE_COPIES,
        near_copies=JaccardSettings.threshold,
    )
    if "n_chars" in docs.columns:
        char_count = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned_df = cleaned_df.withColumn(
            "n_chars", F.when(is_changed, char_count).otherwise(F.col("n_chars"))
        )
    return cleaned_df.drop("removed_lines").toDF(*docs.columns)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Drop rows with a null id."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a copy of a ``benchmark`` item, and rows with a null id, which cannot be checked."""
    matches_df = find_benchmark_copies(docs, read_table(spark, sf_dir, "benchmark"))
    contaminated_ids_df = materialize(matches_df.select("doc_id").distinct())
    keyed_df = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("row")
    )
    return keyed_df.join(contaminated_ids_df, "doc_id", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the token ids into sequences, returning one row per chunk."""
    return packed(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", delete_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written as Parquet to the checkpoint directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
