import random
from collections import defaultdict

import numpy as np
import pytest

from tests.building import sort_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, ascii_lower, corpus, generate_text
from votemart.llm.line_dedup import build_line_index, remove_common_lines
from votemart.llm.perfect_hash import PerfectHash

PARAMETRIZE_PROBE_MODES = pytest.mark.parametrize(
    "max_broadcast_bytes", [2**20, -1], ids=["broadcast", "messages"]
)


def reference_line_dedup(rows):
    def normalise_line(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise_line(line)] |= {doc_id} - {None}
    max_doc_id_by_line = {
        line: max(doc_ids)
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(doc_ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_doc_id_by_line.get(normalise_line(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(
        2**64, size=(count, 2), dtype=np.uint64
    )
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.bits.nbytes * 8 <= 4 * count + 256
    assert all(-1 <= slot < count for slot in perfect_hash.slots(keys + np.uint64(1)))


@PARAMETRIZE_PROBE_MODES
def test_keeps_common_lines_only_in_document_with_highest_id(
    spark, max_broadcast_bytes
):
    rng = random.Random(3)
    line_pool = [generate_text(rng, rng.randint(3, 14)) for _ in range(150)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
    ]

    def generate_line():
        line = rng.choice(
            [line_pool[0] * 4, rng.choice(line_pool), generate_text(rng, 10)]
        )
        return rng.choice([line, line.upper(), f" \t{line}\r", f" {line}"])

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 16))))
        for doc_id in range(-150, 150)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, start=2**62),
        (None, rows[0][1]),
        *[(500, "x" * 50)] * 6,
    ]
    rows += [(doc_id, "y" * 40 + "\n" + "y" * 40) for doc_id in range(600, 605)] + [
        (700, "\n".join(line_pool * 100))
    ]
    docs = corpus(spark, rows)
    index = build_line_index(docs, lines_per_shard=300)
    cleaned_df = remove_common_lines(
        docs, index, max_broadcast_bytes=max_broadcast_bytes, block_bytes=100_000
    )
    assert index.shard_count > 3
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == sort_rows(reference_line_dedup(rows))
    assert (
        cleaned_df.columns == [*docs.columns, "n_dropped"]
        and cleaned_df.first().row == "row"
    )


@PARAMETRIZE_PROBE_MODES
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "z" * 60)]])
def test_corpus_without_duplicate_lines_is_unchanged(spark, max_broadcast_bytes, rows):
    docs = corpus(spark, rows)
    cleaned_df = remove_common_lines(
        docs, build_line_index(docs), max_broadcast_bytes=max_broadcast_bytes
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == rows
