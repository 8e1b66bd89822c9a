"""Table-level corpus queries. Each query takes a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitgraph.llm.decontamination import find_benchmark_copies
from transitgraph.llm.embedding_dedup import find_near_duplicate_vectors
from transitgraph.llm.jaccard_join import cluster_near_duplicates
from transitgraph.llm.language_id import identify_languages, train_language_model
from transitgraph.llm.lexical_search import search
from transitgraph.llm.line_dedup import remove_repeated_runs
from transitgraph.llm.packing import pack_documents
from transitgraph.llm.periodic_runs import collapse_periodic_runs
from transitgraph.llm.quality import score_quality, train_quality_model
from transitgraph.llm.rule_ledger import BASE, STANDARD, Ledger
from transitgraph.llm.secret_scan import BASE_PATTERNS, scan_secrets
from transitgraph.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from transitgraph.llm.url_labels import labelled_urls
from transitgraph.llm.warc import (
    parse_page_id,
    read_archives,
    sha1_base32,
    write_archives,
)
from transitgraph.sources.scratch import new_scratch_folder

MIN_QUALITY = 0.3
BOILERPLATE_COPIES = 5
TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table_name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_and_score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a quality model with one of five folds held out, and add its ``score`` to every document."""
    return score_quality(
        documents, train_quality_model(documents, labels.filter(~_in_fold(0, 5)))
    )


def packed(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk with its token ``ids`` and their checksum.

    ``tokenizer_dir`` contains the vocabulary file and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    chunks = pack_documents(documents, vocab_path, END_OF_DOCUMENT).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match vectors within each label at cosine similarity >= 0.98, and pick one representative per cluster."""
    return find_near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, its prediction, and whether its label was held out of training."""
    scored = train_and_score_quality(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify pages by the longest matching URL rule, falling back to a model trained on the built-in labels."""
    classified = classify_urls(
        read_table(spark, sf_dir, "pages"),
        train_url_model(labelled_urls(spark)),
        URL_RULES,
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and match count at Jaccard similarity >= 0.8 over five-word shingles."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of four folds held out."""
    documents = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    predictions = identify_languages(
        documents, train_language_model(documents.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and best match."""
    documents = read_table(spark, sf_dir, "documents")
    matches = find_benchmark_copies(documents, read_table(spark, sf_dir, "benchmark"))
    best_match = F.min_by(
        F.struct("item_id", "similarity", "start", "end"),
        F.struct(-F.col("similarity"), "item_id"),
    )
    match_stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_match.alias("closest")
    )
    joined = documents.select("doc_id").join(match_stats, "doc_id", "left")
    return joined.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "closest.*",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packed(read_table(spark, sf_dir, "documents")).drop("ids")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each record's metadata.

    Size and digest are computed from the payload for responses. Revisits have no payload, so their headers are used.
    """
    scratch_dir = new_scratch_folder(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages"), scratch_dir.path)
    scratch_dir.remove_at_exit()
    headers = F.col("headers")
    is_revisit = F.col("record_type") == "revisit"
    size = F.when(is_revisit, F.col("http_headers")["content-length"].cast("long"))
    digest = F.when(
        is_revisit, F.substring_index(headers["warc-payload-digest"], ":", -1)
    )
    return read_archives(spark, scratch_dir.path).select(
        parse_page_id(headers["warc-record-id"]).alias("page_id"),
        size.otherwise(F.octet_length("payload")).alias("payload_bytes"),
        digest.otherwise(sha1_base32(F.col("payload"))).alias("payload_digest"),
        "record_type",
        parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen line runs and boilerplate from each document, and report which lines were removed."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    cleaned = remove_repeated_runs(documents, boilerplate_copies=BOILERPLATE_COPIES)
    return cleaned.select(
        "doc_id",
        "text",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's findings as ``kind:start:end``, plus counts and a digest of the base-pattern findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ],
        F.sha2(format_spans(filter_by_kind(*BASE_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def summarise_runs(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count and longest run, plus digests of all runs and the collapsed text."""
    longest = "array_min(transform(runs, run -> struct(-run.length AS rank, run.start, run.period, run.length)))"
    run_csv = "array_join(transform(runs, run -> concat(concat_ws(',', run.start, run.length, run.period), '\\n')), '')"
    normalized_text = F.trim(
        F.regexp_replace("collapsed", r"[\x09-\x0D]\s*|\x20\s+", " ")
    )
    return collapse_periodic_runs(documents).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[
            F.expr(f"{longest}.{name} AS {name}")
            for name in ("start", "length", "period")
        ],
        F.expr(f"1000 * {longest}.length DIV {longest}.period AS exponent_milli"),
        F.sha2(F.expr(run_csv), 256).alias("runs_sha256"),
        F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("collapsed_sha256"),
    )


def _build_stored_ledger(documents: DataFrame, *keep_cols: str) -> Ledger:
    scratch_dir = new_scratch_folder(documents.sparkSession, "ledger")
    ledger = Ledger.of(documents, keep=keep_cols).write(scratch_dir.path)
    scratch_dir.remove_at_exit()
    return ledger


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the rule ledger and return each document's verdict under the standard policy."""
    ledger = _build_stored_ledger(read_table(spark, sf_dir, "documents"))
    base_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    base_failed = f"failures & {ledger.mask(BASE.required)} != 0 AS base_failed"
    return ledger.verdicts(STANDARD).selectExpr(
        "doc_id",
        *base_cols,
        base_failed,
        "kept",
        "policy",
        "failures",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def quality_rule_ablations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, per source and standard-policy rule, the documents that fail it and those recovered by disabling it."""
    return _build_stored_ledger(
        read_table(spark, sf_dir, "documents"), "source"
    ).ablations(STANDARD, by=["source"])


def quality_rule_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, per standard-policy rule pair, the documents that fail both and those recovered only by disabling both."""
    return _build_stored_ledger(read_table(spark, sf_dir, "documents")).pair_ablations(
        STANDARD
    )


def best_documents_for_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    return search(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
