import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tests.building import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    replace_random_words,
    split_words,
)
from votemart.llm import count_min
from votemart.llm.blocks import Blocks
from votemart.llm.substring_dedup import remove_repeated_passages
from votemart.llm.tables import select_id_and_text
from votemart.llm.words import Words, fingerprints


def reference_substring_dedup(rows, width):
    def sliding_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    first_doc_ids = {}
    for doc_id, text in sort_rows(row for row in rows if row[0] is not None):
        for _, window in sliding_windows(split_words(text)):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, window in sliding_windows(words)
            if doc_id is not None and first_doc_ids[window] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        deduped_text = " ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        yield doc_id, deduped_text, len(words), len(removed), [
            (span[0], span[-1] + 1) for span in spans
        ]


@pytest.mark.parametrize(("width", "block_bytes"), [(13, 20_000), (1, 2**20)])
def test_removes_repeated_passages_from_all_but_first_document(
    spark, width, block_bytes
):
    rng = random.Random(4)
    passages = [generate_text(rng, length) for length in (12, 13, 14, 60, 60)]

    def generate_document():
        parts = [
            rng.choice(
                [
                    generate_text(rng, 9),
                    rng.choice(passages),
                    replace_random_words(rng, passages[3], 2),
                ]
            )
            for _ in range(3)
        ]
        return rng.choice([" ", "\n", " \t "]).join(parts)

    rows = [
        (doc_id, generate_document()) for doc_id in rng.sample(range(-999, 999), 200)
    ]
    rows += [(doc_id, passages[4]) for doc_id in range(1_000, 1_100)] + [
        (1_100, passages[4].upper())
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, start=2**63 - len(EDGE_CASE_TEXTS)),
        (None, passages[3]),
        *[(2_000, generate_text(rng, 30))] * 2,
    ]
    rows += [
        (3_000, "again " * 40),
        (3_001, "again " * 13),
        (3_002, f"{generate_text(rng, 60_000)} {passages[3]}"),
    ]
    deduped_df = remove_repeated_passages(corpus(spark, rows), width, block_bytes)
    assert collect_sorted_rows(deduped_df) == sort_rows(
        reference_substring_dedup(rows, width)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "too short")]])
def test_handles_corpus_with_no_complete_windows(spark, rows):
    assert collect_sorted_rows(remove_repeated_passages(corpus(spark, rows))) == list(
        reference_substring_dedup(rows, 13)
    )


def test_count_min_sketch_never_underestimates_and_has_few_false_positives(spark):
    rows = enumerate(
        " ".join(["hot", f"pair{row // 2}", *(f"{row}.{n}" for n in range(50))])
        for row in range(400)
    )
    blocks = Blocks(select_id_and_text(corpus(spark, rows)), block_bytes=20_000)
    num_shards = blocks.count

    def hash_words(block):
        return fingerprints(Words.of(block.texts).values)[:, 0]

    def estimate_counts(block, sketch_shards):
        counts = count_min.estimates(
            hash_words(block), sketch_shards, num_shards
        ).astype(np.int64)
        return pa.table({"word": Words.of(block.texts).values, "count": counts})

    counts = dict(
        collect_sorted_rows(
            blocks.map_with(
                count_min.build_merged_sketch(blocks, hash_words),
                estimate_counts,
                "word string, count long",
            )
        )
    )
    assert (
        num_shards > 5
        and counts.pop("hot") >= 400
        and all(counts.pop(f"pair{number}") >= 2 for number in range(200))
    )
    assert min(counts.values()) == 1 and sum(
        count > 1 for count in counts.values()
    ) < 0.03 * len(counts)
