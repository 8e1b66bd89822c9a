"""Tests for tokenization and sequence packing: the sum-of-squares placement rule and lossless round trips."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import prose, table, with_conflicting_columns
from tests.support import rows
from transitgraph.llm import tokenizing
from transitgraph.llm.packing import SumOfSquaresPacker, pack_documents
from transitgraph.llm.queries import TOKENIZER_NAME
from transitgraph.llm.tokenizing import TextEncoder, pack_ids

EDGE_CASE_FRAGMENTS = [
    *"aZ.,'!7 \t\n\x0b\x1c\u0085\u00a0\u0301\u200bİΣßéÉ山😀",
    *["'s", "'ll", "word", "Word", "<|endoftext|>", "<|ENDOFTEXT|>", " ", " ", ". "],
]


def count_fill_levels(packer):
    return Counter(
        sum(segment.length for segment in window) for window in packer.windows
    )


def test_placement_minimizes_sum_of_squared_counts():
    rng, packer = Random(0), SumOfSquaresPacker(20)

    def sum_of_squares(counts):
        return sum(count**2 for level, count in counts.items() if 0 < level < 20)

    for doc_id in range(500):
        length, before = rng.randint(1, 20), count_fill_levels(packer)
        levels_desc = sorted((0, *before), reverse=True)
        candidates = [
            before + Counter([level + length]) - Counter([level])
            for level in levels_desc
            if level + length <= 20
        ]
        packer.add(doc_id, length)
        assert count_fill_levels(packer) == min(candidates, key=sum_of_squares)


def test_documents_that_fit_are_not_split_unless_padding_is_limited():
    rng, packer = Random(1), SumOfSquaresPacker(100)
    for doc_id in range(300):
        packer.add(doc_id, rng.randint(40, 70))
    assert sum(map(len, packer.finish(max_padding=100))) == 300
    packer.windows = packer.finish(max_padding=0)
    assert (
        sum(count for level, count in count_fill_levels(packer).items() if level != 100)
        <= 1
    )


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_on_full_texts(
    tokenizer_dir, name, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_BYTES_AT_ONCE", 1000)
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 50_000)
    tokenizer_json = (tokenizer_dir / name).read_text("utf-8")
    rng = Random(0)
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
        for _ in range(4000)
    ]
    texts += [
        f"{chr(code_point)} A{chr(code_point)}b {chr(code_point) * 2}?!"
        for code_point in range(0x600)
    ]
    for text, ids in zip(
        texts, encoder(pa.array(texts).cast(pa.binary())), strict=True
    ):
        assert ids == pack_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
        ), repr(text)


def test_packing_fills_sequences_and_round_trips_regardless_of_partitioning(
    spark, tokenizer_dir
):
    rng = Random(2)
    tokenizer_path = str(tokenizer_dir / TOKENIZER_NAME)
    texts = [
        None,
        "",
        " ",
        prose(rng, 30_000),
        *(prose(rng, rng.randrange(150)) for _ in range(400)),
    ]
    documents = with_conflicting_columns(
        table(spark, enumerate(texts)), "shard", "turn", "ids", "start"
    )
    segments = rows(
        pack_documents(
            documents,
            tokenizer_path,
            end_id=1,
            capacity=256,
            max_padding=4,
            shard_bytes=100_000,
        )
    )
    assert segments == rows(
        pack_documents(documents.repartition(5), tokenizer_path, 1, 256, 4, 100_000)
    )

    restored = defaultdict(bytes)
    sequence_lengths = defaultdict(int)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    for doc_id, start, length, doc_tokens, _, _, ids in segments:
        assert (4 * start, 4 * length, doc_tokens) == (
            len(restored[doc_id]),
            len(ids),
            len(expected[doc_id]),
        )
        restored[doc_id] += ids
    assert list(restored.values()) == [pack_ids(ids) for ids in expected]
    for _, _, length, _, sequence_id, offset, _ in sorted(
        segments, key=lambda segment: segment[5]
    ):
        assert offset == sequence_lengths[sequence_id] and 0 < length <= 256 - offset
        sequence_lengths[sequence_id] += length
    shards = {sequence_id >> 32 for sequence_id in sequence_lengths}
    assert len(shards) > 2 and sum(
        num_tokens < 252 for num_tokens in sequence_lengths.values()
    ) <= len(shards)


def test_duplicate_rows_null_ids_and_empty_input(spark, tokenizer_dir):
    tokenizer_path = str(tokenizer_dir / TOKENIZER_NAME)
    segments = rows(
        pack_documents(
            table(spark, [(1, "a"), (1, "a"), (None, None)]), tokenizer_path, end_id=1
        )
    )
    assert [segment[:4] for segment in segments] == [
        (1, 0, 2, 2),
        (1, 0, 2, 2),
        (None, 0, 1, 1),
    ]
    assert rows(pack_documents(table(spark, []), tokenizer_path, end_id=1)) == []
