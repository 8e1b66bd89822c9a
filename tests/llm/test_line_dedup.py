"""Tests for winnowing-based line deduplication against a brute-force search for repeated runs of any length."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm.support import get_query_plan, table, with_conflicting_columns
from tests.support import rows
from transitgraph.llm.line_dedup import remove_repeated_runs
from transitgraph.llm.queries import deduplicated_lines


def brute_force_line_dedup(records, min_lines, min_chars):
    seen = set()
    for doc_id, text in sorted(records):
        lines, removed = text.split("\n"), set()
        non_blank = [line_no for line_no, line in enumerate(lines) if line.strip()]
        for start in range(len(non_blank)):
            for stop in range(start + 1, len(non_blank) + 1):
                run = tuple(lines[line_no].strip() for line_no in non_blank[start:stop])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    removed.update(range(non_blank[start], non_blank[stop - 1] + 1))
                seen.add(run)
        yield doc_id, "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        ), sorted(removed)


@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 200), (5, 30), (2, 1)])
def test_repeated_run_removal_matches_brute_force(spark, min_lines, min_chars):
    rng = Random(min_lines)
    lines = ["", " ", "a", " a\r", *"bcdefg", "h" * 14, "i" * 16, "j" * 199, "k" * 200]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(200)]
    records = list(zip(rng.sample(range(-100, 900), 230), texts + texts[:30]))
    result = rows(remove_repeated_runs(table(spark, records), min_lines, min_chars))
    assert sorted(result) == list(brute_force_line_dedup(records, min_lines, min_chars))


def test_detects_run_whose_lines_first_occur_elsewhere(spark):
    texts = ["c\nb\na", "x\na\nb\nc", "a\nb\ny\nb\nc", "top\na\n\nb\nc\n\nend"]
    result = rows(remove_repeated_runs(table(spark, enumerate(texts))))
    assert [row[1] for row in result] == [*texts[:3], "top\n\nend"]


def test_removes_isolated_short_line_only_when_frequent(spark, tmp_path):
    # The notices are synthetic.
    texts = [f"page {n}\nAccept cookies" for n in range(5)] + [
        f"letter {n}\nThanks" for n in range(4)
    ]
    documents = table(spark, [*enumerate(texts), (8, texts[8])])
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        *enumerate([texts[0], "page 1", "page 2", "page 3", "page 4", *texts[5:]]),
        (8, texts[8]),
    ]
    assert [
        row[:2] for row in rows(deduplicated_lines(spark, str(tmp_path)))
    ] == expected
    assert (
        rows(corpus_pipeline.delete_repeated_lines(spark, documents, str(tmp_path)))
        == expected
    )


def test_removes_repeated_boilerplate_in_addition_to_runs(spark):
    rng = Random(0)
    lines = [
        "",
        " 1\r",
        "k" * 200,
        *map(str, range(50)),
        *(f"Notice number {n}" for n in range(150)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(20))) for _ in range(80)]
    records = list(enumerate(texts + texts[:10]))
    doc_freqs = Counter(
        line
        for _, text in records
        for line in set(text.split("\n"))
        if line.startswith("Notice")
    )
    seen, expected = set(), []
    for (doc_id, text), (_, _, removed) in zip(
        records, brute_force_line_dedup(records, 3, 200)
    ):
        for line_no, line in enumerate(map(str.strip, text.split("\n"))):
            if line in seen and doc_freqs[line] >= 5:
                removed.append(line_no)
            seen.add(line)
        expected.append((doc_id, sorted(set(removed))))
    cleaned = remove_repeated_runs(table(spark, records), boilerplate_copies=5)
    assert rows(cleaned.select("doc_id", "removed_lines")) == expected


def test_preserves_braces_and_common_statements_in_code(spark):
    c_template = "#include <stdatomic.h>\nint f{0}(void)\n{{\n    g({0});\n    return EXIT_SUCCESS;\n}}"
    python_template = "import numpy as np\ndef f{0}():\n    raise NotImplementedError\nDEFAULT_ENCODING = None"
    texts = [
        template.format(n)
        for template in (c_template, python_template)
        for n in range(8)
    ]
    texts.append("\n".join(f"verse {n}\nAnd the chorus goes again" for n in range(8)))
    cleaned = remove_repeated_runs(table(spark, enumerate(texts)), boilerplate_copies=5)
    assert [row[1] for row in rows(cleaned)] == texts


def test_edge_case_rows(spark, capsys):
    run = "a\nb\nc"
    long_text = "\n".join(map(str, range(40_000)))
    records = [
        (None, run),
        (1, None),
        (2, ""),
        (3, run),
        (3, run),
        (4, run),
        (4, "d"),
        (5, long_text),
        (6, f"{long_text}\nnew"),
    ]
    extra_cols = ("lines", "row", "removed", "text_hash", "size")
    cleaned = remove_repeated_runs(
        with_conflicting_columns(
            table(spark, [*records, (7, "z\n" * 1000)]), *extra_cols, "removed_lines"
        )
    )
    assert cleaned.columns == [
        "doc_id",
        "text",
        *extra_cols,
        "removed_lines",
    ] and "Python" not in get_query_plan(cleaned, capsys)
    expected = [
        (1, None),
        (2, ""),
        (3, run),
        (3, run),
        (4, ""),
        (4, "d"),
        (5, long_text),
        (6, "new"),
        (7, "z\n"),
        (None, run),
    ]
    assert [row[:-1] for row in rows(cleaned)] == [
        (*row, *["extra"] * len(extra_cols)) for row in expected
    ]


def test_empty_input(spark):
    assert rows(remove_repeated_runs(table(spark, []))) == []
