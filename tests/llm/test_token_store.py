"""Round-trip tests for directly addressable codes (DACs) and the token store."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import documents, prose, table, with_edge_case_rows
from tillhouse.llm import dac
from tillhouse.llm.token_store import read_tokens, lookup_tokens, write_tokens
from tillhouse.llm.tokenisation import Vocabulary

TEXT_FRAGMENTS = [
    " ",
    "\n",
    " ",
    " ",
    "\x1c",
    "'s",
    "'",
    "E",
    "́",
    "İ",
    "Σ",
    "ß",
    "😀",
    "!",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|", "7", "word", "\x00", "日本"]


@pytest.fixture(scope="module")
def vocabulary():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Vocabulary.from_file(path, end_id=2, by_word=True)


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def build_dac_reader(values, read_sizes=None):
    data = dac.encode(np.array(values, np.uint32))

    def read(offset, size):
        if read_sizes is not None:
            read_sizes.append(size)
        return data[offset : offset + size]

    return dac.DacReader(read), len(data)


@given(
    st.lists(st.integers(0, 5) | st.integers(0, 2**32 - 1), max_size=40),
    st.integers(1, 50),
)
@settings(database=None, deadline=None)
def test_dac_range_reads_round_trip(pattern, repeats):
    values = pattern * repeats
    reader, _ = build_dac_reader(values)
    assert reader.between(0, len(reader)).tolist() == values
    start = len(values) // 3
    assert reader.between(start, 2 * start).tolist() == values[start : 2 * start]


def test_dac_encodes_small_values_compactly_and_lookups_read_few_bytes():
    values = (50_000 ** np.random.default_rng(1).random(200_000) ** 2).astype(int)
    read_sizes = []
    reader, encoded_size = build_dac_reader(values, read_sizes)
    assert encoded_size < 1.2 * len(values)
    for index in (0, 511, 512, 513, int(values.argmax()), len(values) - 1):
        read_sizes.clear()
        assert reader[index] == values[index] and sum(read_sizes) < 600
    with pytest.raises(IndexError):
        reader[len(values)]


@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=4
    )
)
@settings(database=None, deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, encode, texts):
    for vocab in (vocabulary, Vocabulary(vocabulary.definition, end_id=2)):
        ids, counts = vocab.encode(pa.array(texts, pa.string()))
        assert ids.tolist() == [token for text in texts for token in encode(text)]
        assert counts.tolist() == [len(encode(text)) for text in texts]


def test_token_store_round_trips_in_doc_id_order(
    spark, configure, tmp_path, vocabulary, encode
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(1)
    store_dir = str(tmp_path / "a store")
    lengths = [rng.randint(1, 200) for _ in range(100)] + [80_000]
    rows = with_edge_case_rows([" ".join(prose(rng, length)) for length in lengths]) + [
        (-(2**63), "low")
    ]
    rng.shuffle(rows)
    assert write_tokens(documents(spark, rows), store_dir, vocabulary).count() > 3

    all_tokens, expected = [], []
    for doc_id, text in sorted(
        rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")
    ):
        ids = encode(text)
        expected.append(
            (doc_id, len(all_tokens), len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        all_tokens += ids
    assert_same_rows(read_tokens(spark, store_dir), expected)

    valid_positions = {0, len(all_tokens) - 1, *rng.sample(range(len(all_tokens)), 200)}
    requested_positions = [*valid_positions, 0, -1, len(all_tokens), None]
    positions_df = table(
        spark, [(pos,) for pos in requested_positions], position=pa.int64()
    )
    assert_same_rows(
        lookup_tokens(positions_df, store_dir),
        [(pos, all_tokens[pos]) for pos in valid_positions],
    )
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, rows), store_dir, vocabulary)


def test_empty_input(spark, tmp_path, vocabulary):
    write_tokens(documents(spark, []), str(tmp_path / "store"), vocabulary)
    assert collect_rows(read_tokens(spark, str(tmp_path / "store"))) == []


def test_skewed_doc_id_is_split_across_tasks_in_sorted_order(
    spark, configure, tmp_path, vocabulary
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    store_dir = str(tmp_path / "tokens")
    docs_df = documents(spark, [(None, "a " * count) for count in reversed(range(70))])
    manifest = write_tokens(docs_df, store_dir, vocabulary)
    assert max(row.n_documents for row in manifest.collect()) < 70 / 4
    stored_rows = read_tokens(spark, store_dir).orderBy("start").collect()
    assert [row.n_tokens for row in stored_rows] == list(range(1, 71))
