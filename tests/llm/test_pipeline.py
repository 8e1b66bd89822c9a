"""Tests for the corpus pipeline and full-table queries, using a synthetic corpus with injected test cases."""

from __future__ import annotations

import base64
import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

import corpus_pipeline
from tests.llm.support import (
    replace_random_words,
    junk,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import rows
from transitgraph.llm import queries

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
JUNK = range(100, 140)
EXACT_COPY = 140
NEAR_COPY = 141
SHARES_PASSAGE = 142
LEAK = 143


@pytest.fixture(scope="module")
def texts():
    rng = Random(0)
    clean = [f"{prose(rng, 70)}\n{prose(rng, 80)}" for _ in range(100)]
    near_duplicate = "\n".join(
        replace_random_words(rng, line, 1) for line in clean[1].split("\n")
    )
    injected = [
        clean[0],
        near_duplicate,
        f"{prose(rng, 60)}\n{clean[2].splitlines()[0]}",
        prose(rng, 200),
    ]
    return [*clean, *(junk(rng, 100) for _ in JUNK), *injected]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": table(
            spark,
            [(n, text, "xx", None, len(text)) for n, text in enumerate(texts)],
            DOCUMENT_SCHEMA,
        ),
        "labels": table(
            spark,
            [(n, int(n not in JUNK)) for n in range(140)],
            "doc_id long, quality int",
        ),
        "benchmark": table(
            spark,
            [(7, " ".join(texts[LEAK].split()[90:130]))],
            "item_id long, text string",
        ),
        "pages": table(
            spark,
            [(1, "é"), (2, "é"), (3, None)],
            "page_id long, html string, url string",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, folder, texts, tokenizer_dir, monkeypatch
):
    stage_outputs = []
    original_stage = corpus_pipeline.stage
    monkeypatch.setattr(
        corpus_pipeline,
        "stage",
        lambda docs: stage_outputs.append(original_stage(docs)) or stage_outputs[-1],
    )
    segments = corpus_pipeline.run(spark, folder)

    remaining_ids = set(range(len(texts)))
    for docs, dropped_ids in zip(
        stage_outputs, [JUNK, [EXACT_COPY], [NEAR_COPY], [LEAK]]
    ):
        remaining_ids -= set(dropped_ids)
        assert docs.dtypes == table(spark, [], DOCUMENT_SCHEMA).dtypes
        assert [row[0] for row in rows(docs)] == sorted(remaining_ids)
    expected_texts = {
        n: texts[n].split("\n")[0] if n == SHARES_PASSAGE else texts[n]
        for n in sorted(remaining_ids)
    }
    assert rows(stage_outputs[3]) == [
        (n, text, "xx", None, len(text)) for n, text in expected_texts.items()
    ]
    assert {row[0] for row in rows(segments)} == remaining_ids
    assert all(
        checksum == zlib.crc32(ids)
        for checksum, ids in rows(segments.select("ids_crc32", "ids"))
    )


def test_drops_near_duplicates_entirely_and_strips_only_quoted_lines(spark, folder):
    rng = Random(2)
    footer = prose(rng, 80)
    originals = [[prose(rng, 50) for _ in range(10)] for _ in range(20)]
    near_duplicates = [
        [
            replace_random_words(rng, line, int(n in (2, 7)))
            for n, line in enumerate(lines)
        ]
        for lines in originals * 2
    ]
    quoting_doc = [prose(rng, 300), *originals[0][:4]]
    texts = [
        footer,
        *(
            "\n".join([*lines, footer])
            for lines in (*originals, quoting_doc, *near_duplicates, near_duplicates[0])
        ),
    ]
    cleaned = corpus_pipeline.delete_repeated_lines(
        spark, table(spark, enumerate(texts)), folder
    )
    deduplicated = rows(
        corpus_pipeline.keep_one_of_each_class(
            spark, corpus_pipeline.stage(cleaned), folder
        )
    )
    assert deduplicated == list(
        enumerate([footer, *map("\n".join, originals), quoting_doc[0]])
    )


def run_each_stage(spark, docs, folder):
    def run_stage(stage):
        result = stage[1](spark, docs, folder)
        return result.columns, rows(result)

    with ThreadPoolExecutor() as pool:
        return list(pool.map(run_stage, corpus_pipeline.STAGES))


def test_each_stage_handles_edge_case_rows(spark, folder, texts, tokenizer_dir):
    long_text = prose(Random(1), 50_000)
    records = [
        (201, None),
        (202, ""),
        (203, texts[0]),
        (203, texts[0]),
        (204, long_text),
        (None, texts[1]),
    ]
    docs = with_conflicting_columns(
        table(spark, records, DOCUMENT_SCHEMA),
        "score",
        "row",
        "removed_lines",
        "kept",
        "item_id",
        "ids",
    )
    *filter_outputs, (_, segments) = run_each_stage(spark, docs, folder)
    input_rows = rows(docs)
    assert filter_outputs == [
        (docs.columns, input_rows),
        (docs.columns, input_rows),
        (docs.columns, input_rows[:3] + input_rows[4:5]),
        (docs.columns, input_rows[:5]),
    ]
    assert [segment[0] for segment in segments if segment[1] == 0] == [
        201,
        202,
        203,
        203,
        204,
        None,
    ]


def test_each_stage_handles_empty_input(spark, folder, tokenizer_dir):
    assert [
        result
        for _, result in run_each_stage(
            spark, table(spark, [], DOCUMENT_SCHEMA), folder
        )
    ] == [[]] * 5


def test_contamination_is_reported_for_every_document(spark, folder, texts):
    result = rows(queries.benchmark_contamination(spark, folder))
    assert result[:LEAK] == [(n, False, 0, None, None, None, None) for n in range(LEAK)]
    assert result[LEAK][:5] == (LEAK, True, 1, 7, 1)


def test_archived_pages_report_full_payload_length_and_digest(spark, folder):
    digest, empty_digest = (
        base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        for text in ("é", "")
    )
    expected = [
        (1, 2, digest, "response", None),
        (2, 2, digest, "revisit", 1),
        (3, 0, empty_digest, "response", None),
    ]
    assert rows(queries.archived_pages(spark, folder)) == expected


def test_document_secrets_reports_counts_and_span_digest(spark, tmp_path):
    # The token is a dummy value, not a real credential.
    table(spark, [(1, "é token=" + "a1" * 12), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spans = {1: "assign:2:32,hex:8:32", 2: ""}
    expected = [
        (n, 2 - n, 0, 2 - n, hashlib.sha256(text.encode()).hexdigest(), text)
        for n, text in spans.items()
    ]
    assert rows(queries.document_secrets(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(
    ("query", "truth", "is_right", "fold", "folds"),
    [
        (queries.quality_scores, "labels", "predicted = quality", 0, 5),
        (queries.document_languages, "documents", "lang_pred = lang", 2, 4),
    ],
)
def test_held_out_accuracy_on_sample_tables(
    spark, data_dir, query, truth, is_right, fold, folds
):
    sample_dir = str(data_dir / "sf0.01")
    labeled_predictions = query(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, truth), "doc_id"
    )
    result = rows(labeled_predictions.selectExpr("doc_id", "held_out", is_right))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % folds == fold)
        for doc_id, held_out, _ in result
    )
    outcomes = [is_correct for _, held_out, is_correct in result if held_out]
    assert sum(outcomes) >= 0.95 * len(outcomes) > 50
