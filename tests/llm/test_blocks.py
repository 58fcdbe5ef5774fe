import pyarrow as pa
import pytest

from tests.building import collect_sorted_rows
from tests.llm.corpora import corpus
from votemart.llm.blocks import Blocks
from votemart.llm.tables import select_id_and_text

SKEWED_CORPORA = {
    "one text": [(doc_id, "the same text") for doc_id in range(900)],
    "one id": [(7, f"text {i}") for i in range(900)],
    "no id": [(None, f"text {i}") for i in range(900)],
}


@pytest.mark.parametrize("kind", SKEWED_CORPORA)
def test_blocks_are_balanced_on_skewed_input(spark, kind):
    blocks = Blocks(
        select_id_and_text(corpus(spark, SKEWED_CORPORA[kind])), block_bytes=7_000
    )
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            blocks.map(
                lambda block: pa.table({"size": [len(block.texts)]}), "size long"
            )
        )
    ]
    assert sum(sizes) == 900 and max(sizes) < 1.5 * 900 / blocks.count
