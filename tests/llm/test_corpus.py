"""Test that rows with duplicate or null ids stay distinct in operators that join on row keys."""

import pytest

from tests.compare import assert_same_rows
from tests.llm.made_up import documents
from tillhouse.llm.corpus import select_keyed_texts
from tillhouse.llm.jaccard import drop_near_duplicates


@pytest.mark.parametrize("doc_id", ["NULL", "7"])
def test_distinct_texts_with_same_id_get_unique_keys(spark, doc_id):
    docs = spark.range(10**6).selectExpr(
        f"{doc_id} AS doc_id", "md5(string(id)) AS text"
    )
    assert select_keyed_texts(docs).select("key").distinct().count() == 10**6


def test_checksum_collision_keeps_both_texts(spark):
    # These two words have the same CRC-32.
    rows = [(None, "plumless"), (None, "buckeroo")]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)).select("doc_id", "text"), rows
    )
