"""Deduplicate runs of lines across the corpus using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is the shortest run starting at a given line that meets the length threshold. Its minimum line hash is a
fingerprint, so two copies of a qualifying run always share one. Positions that share a fingerprint are extended in both
directions, up to the window size, and each extension is matched to its first occurrence. Matches from neighbouring
fingerprints overlap and together cover the full run. Positions are never compared pairwise, so a line that occurs in
every document costs no more than any other. All processing runs in the JVM.

Boilerplate is often a single short line. A line that looks like a notice can therefore form its own window, but only
qualifies as a run if it occurs in enough documents.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitgraph.llm.skew import group_size, salted_join
from transitgraph.sources.scratch import stage

# The text hash distinguishes rows that share an id.
_DOCUMENT_KEYS = ["doc_id", "text_hash", "text_bytes"]
# A notice has at least twelve letters and no code-like prefix, suffix or punctuation.
_NOTICE_PATTERN = r"\A(?![\s\p{Ll}])(?=(?:\P{L}*+\p{L}){12})[^{}=]*[^{}=;,:(\[>\s]\s*\z"
_SHINGLE_WORDS = 5


def remove_repeated_runs(
    documents: DataFrame,
    min_lines: int = 3,
    min_chars: int = 200,
    drop_emptied: bool = False,
    boilerplate_copies: int | None = None,
    near_copies: float | None = None,
) -> DataFrame:
    """Remove duplicate runs of at least ``min_lines`` lines or ``min_chars`` characters from each row's ``text``.

    A run is a duplicate if the same lines start earlier in the same document or occur in one with a smaller ``doc_id``,
    so the first occurrence of every line is kept. ``removed_lines`` lists the zero-based numbers of the removed lines.
    A row is dropped only if ``drop_emptied`` is set and all of its non-blank lines belong to duplicate runs.

    If ``boilerplate_copies`` is set, a notice found in at least that many documents counts as a run on its own. A
    notice is a line with at least twelve letters that is not indented, does not start in lower case, contains none of
    ``{}=`` and does not end in any of ``;,:([>``. This preserves braces and common statements in source code.

    If ``near_copies`` is set, a run is kept when its source document has a similar length and at least that Jaccard
    similarity to this one over five-word shingles. Removing it would leave only the edited lines, which downstream
    near-duplicate detection could not match.

    Lines are split on line feeds, trimmed and compared by 64-bit hash. Blank lines neither count towards nor break a
    run, and are removed only inside one. Null and empty texts pass through unchanged, as do rows with a null id, which
    are excluded from matching. Rows with the same id and text are treated as one document and get the same result.
    Different texts with the same id are ordered by hash. Texts are never truncated, and empty input returns no rows.
    """
    if min_lines < 2 or min_chars < 1:
        raise ValueError(
            "min_lines must be 2 or more and min_chars positive; min_chars=1 deletes every repeated line"
        )
    if boilerplate_copies is not None and boilerplate_copies < 2:
        raise ValueError("boilerplate_copies must be 2 or more")
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    text = F.col("row.text").cast("string")
    rows = rows.withColumns(
        {"text_hash": F.xxhash64(text), "text_bytes": F.octet_length(text)}
    )
    lines = _hash_lines(text, notice_chars=min_chars if boilerplate_copies else 0)
    hashed_docs = stage(
        rows.filter("doc_id IS NOT NULL").select(*_DOCUMENT_KEYS, lines.alias("lines"))
    )

    positions = _winnow_fingerprints(hashed_docs, min_lines, min_chars)
    shared_fingerprints = stage(
        positions.groupBy("fingerprint").agg(group_size()).filter("size > 1")
    )
    matched = salted_join(
        positions, shared_fingerprints, "fingerprint", ["doc_id", "around"]
    )
    duplicates = _find_duplicate_runs(
        stage(_expand_candidate_runs(matched, min_lines, min_chars)),
        boilerplate_copies or 0,
    )
    duplicates = (
        _flag_near_duplicates(stage(duplicates), rows, near_copies)
        if near_copies
        else duplicates
    )
    run_lines = F.sequence("first", "last")
    removed_lines = F.when(F.isnull("spared"), run_lines) if near_copies else run_lines
    removals = duplicates.groupBy(*_DOCUMENT_KEYS).agg(
        _collect_line_numbers(removed_lines).alias("removed"),
        _collect_line_numbers(run_lines).alias("repeated"),
    )
    if drop_emptied:
        line_numbers = hashed_docs.select(*_DOCUMENT_KEYS, "lines.number").distinct()
        is_emptied = F.size(F.array_except("number", "repeated")) == 0
        removals = (
            removals.join(line_numbers, _DOCUMENT_KEYS)
            .withColumn("emptied", is_emptied)
            .drop("number")
        )

    # Use a shuffle hash join to avoid sorting the texts.
    rows = rows.join(
        stage(removals.drop("repeated")).hint("shuffle_hash"), _DOCUMENT_KEYS, "left"
    )
    rows = rows.filter("emptied IS NOT TRUE") if drop_emptied else rows
    rows = rows.withColumn(
        "lines", F.when(F.col("removed").isNotNull(), F.split(text, "\n"))
    )
    retained_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), number -> lines[number])"
    )
    cleaned_text = F.when(F.col("lines").isNull(), text).otherwise(
        F.array_join(retained_lines, "\n")
    )
    column_names = documents.drop("removed_lines").columns
    columns = [
        (cleaned_text if name.lower() == "text" else F.col("row")[name]).alias(name)
        for name in column_names
    ]
    return rows.select(
        *columns,
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"),
    )


def _collect_line_numbers(runs: Column) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_list(runs))))


def _hash_lines(text: Column, notice_chars: int) -> Column:
    """Return an array with a struct of ``number``, ``hash``, ``chars`` and ``notice`` for each non-blank line.

    ``notice`` is true for notices shorter than ``notice_chars``.
    """

    def build_line_struct(line: Column, line_number: Column) -> Column:
        trimmed = F.btrim(line, F.lit(" \t\r"))
        num_chars = F.length(trimmed)
        is_notice = (num_chars < notice_chars) & line.rlike(_NOTICE_PATTERN)
        fields = {
            "number": line_number,
            "hash": F.xxhash64(trimmed),
            "chars": num_chars,
            "notice": is_notice,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    return F.filter(
        F.transform(F.split(text, "\n"), build_line_struct), lambda line: line.chars > 0
    )


def _winnow_fingerprints(
    hashed_docs: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return one row per notice or line with a window's minimum hash, with context centred on it in ``around``."""
    lines = F.col("lines")

    def find_min_hash_index(_: Column, start: Column) -> Column:
        window_lines = [F.get(lines, start + offset) for offset in range(min_lines)]
        cumulative_chars = list(
            accumulate((line.chars for line in window_lines), initial=F.lit(0))
        )
        hashes = F.array(
            *[
                F.when(chars_before < min_chars, line.getField("hash"))
                for chars_before, line in zip(cumulative_chars, window_lines)
            ]
        )
        meets_threshold = window_lines[-1].isNotNull() | (
            F.greatest(*cumulative_chars) >= min_chars
        )
        return F.when(
            meets_threshold,
            start + F.array_position(hashes, F.array_min(hashes)).cast("int") - 1,
        )

    def attach_context(index: Column) -> Column:
        context = F.array(
            *[
                F.get(lines, index + offset)
                for offset in range(1 - min_lines, min_lines)
            ]
        )
        return F.struct(
            lines[index].getField("hash").alias("fingerprint"), context.alias("around")
        )

    # Slice the context before exploding to avoid copying all lines into every row.
    notice_indices = F.transform(lines, lambda line, index: F.when(line.notice, index))
    selected_indices = F.array_compact(
        F.array_union(F.transform(lines, find_min_hash_index), notice_indices)
    )
    return hashed_docs.select(
        *_DOCUMENT_KEYS, F.inline(F.transform(selected_indices, attach_context))
    )


def _expand_candidate_runs(
    positions: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Expand each position into all qualifying runs, with their ``content`` hash and ``first`` and ``last`` line.

    Runs that qualify only as a single-line notice are flagged as ``short``.
    """

    def build_candidate(lines_before: int, lines_after: int) -> Column:
        run = [
            F.get("around", min_lines - 1 + offset)
            for offset in range(-lines_before, lines_after + 1)
        ]
        num_chars = sum(line.chars for line in run)
        content_hash = F.xxhash64(*[line.getField("hash") for line in run]).alias(
            "content"
        )
        meets_threshold = (
            num_chars.isNotNull() if len(run) == min_lines else num_chars >= min_chars
        )
        candidate = F.struct(
            content_hash,
            run[0].number.alias("first"),
            run[-1].number.alias("last"),
            (~meets_threshold).alias("short"),
        )
        return F.when(
            meets_threshold | run[0].notice if len(run) == 1 else meets_threshold,
            candidate,
        )

    candidates = [
        build_candidate(before, after)
        for before in range(min_lines)
        for after in range(min_lines - before)
    ]
    return positions.select(
        *_DOCUMENT_KEYS, F.inline(F.array_compact(F.array(*candidates)))
    )


def _find_duplicate_runs(runs: DataFrame, boilerplate_copies: int) -> DataFrame:
    """Return runs whose content first occurs at an earlier ``origin``.

    Short runs must also occur in at least ``boilerplate_copies`` documents.
    """
    position = F.struct(*_DOCUMENT_KEYS, "first")
    notice_doc_count = F.count_distinct(
        F.when(F.col("short"), F.xxhash64(*_DOCUMENT_KEYS))
    ).alias("holders")
    origins = runs.groupBy("content").agg(
        F.min(position).alias("origin"), group_size(), notice_doc_count
    )
    origins = stage(
        origins.filter(
            f"size > 1 AND (holders = 0 OR holders >= {boilerplate_copies})"
        ).drop("holders")
    )
    return salted_join(runs, origins, "content", ["doc_id", "first"]).filter(
        position > F.col("origin")
    )


def _flag_near_duplicates(
    duplicates: DataFrame, rows: DataFrame, min_similarity: float
) -> DataFrame:
    """Add a ``spared`` column: true if the run's document is a near duplicate of its source, otherwise null."""
    copy_key = F.xxhash64(*_DOCUMENT_KEYS)
    source_key = F.xxhash64(*[f"origin.{name}" for name in _DOCUMENT_KEYS])
    duplicates = duplicates.withColumns({"copy": copy_key, "source": source_key})
    pair_keys = ["copy", "source"]
    size_cols = "text_bytes", "origin.text_bytes"
    pairs = duplicates.filter(
        (copy_key != source_key)
        & (F.least(*size_cols) >= min_similarity**2 * F.greatest(*size_cols))
    )
    pairs = stage(pairs.select(*pair_keys).distinct())
    candidate_docs = stage(
        pairs.select(F.explode(F.array(*pair_keys)).alias("key"))
        .groupBy("key")
        .agg(group_size())
    )

    words = F.split(F.lower(F.col("row.text").cast("string")), r"\s+")
    texts = rows.withColumn("key", copy_key).join(
        candidate_docs.hint("shuffle_hash"), "key"
    )
    texts = texts.select("key", "size", F.explode(F.array(words)).alias("words"))
    shingle_args = ", ".join(
        f"get(words, start + {offset})" for offset in range(_SHINGLE_WORDS)
    )
    shingles = f"transform(sequence(0, greatest(size(words) - {_SHINGLE_WORDS}, 0)), start -> hash({shingle_args}))"
    shingle_sets = stage(
        texts.selectExpr(
            "key", "size", f"array_distinct({shingles}) AS shingles"
        ).dropDuplicates(["key"])
    )
    for join_key in pair_keys:
        pairs = salted_join(
            pairs,
            shingle_sets.toDF(join_key, "size", f"{join_key}_set"),
            join_key,
            pair_keys,
        ).drop("size")
    intersection_size = F.size(F.array_intersect("copy_set", "source_set"))
    similar_pairs = pairs.filter(
        intersection_size * (1 + min_similarity)
        >= min_similarity * (F.size("copy_set") + F.size("source_set"))
    )
    return duplicates.join(
        stage(similar_pairs.select(*pair_keys, F.lit(True).alias("spared"))),
        pair_keys,
        "left",
    )
