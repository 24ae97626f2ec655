"""Test the reports against brute force on the sample corpus, and the pipeline on injected bad records."""

import hashlib
import html
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import (
    remove_repeats_brute_force,
    find_contamination_brute_force,
)
from tests.llm.made_up import documents, apply_random_edits, pages, generate_text, table
from tillhouse.llm import queries
from tillhouse.llm.templates import extract_main_text
from tillhouse.llm.token_store import read_tokens


@pytest.fixture(scope="module")
def sample(small_export):
    def read_rows(table_name, *columns):
        arrow_table = pq.read_table(
            f"{small_export}/{table_name}.parquet", columns=list(columns)
        )
        return list(zip(*arrow_table.to_pydict().values()))

    return read_rows


def sha256(parts, separator):
    return hashlib.sha256(separator.join(parts).encode()).hexdigest()


def get_article_text(page):
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = [html.unescape(block).split() for block in re.split("<[^>]*>", article)]
    return "\n\n".join(" ".join(block) for block in blocks if block)


def test_page_main_text(spark, small_export, sample):
    expected = [
        (page_id, url, get_article_text(page), len(get_article_text(page)))
        for page_id, url, page in sample("pages", "page_id", "url", "html")
    ]
    assert_same_rows(queries.page_main_text(spark, small_export), expected)


def test_template_extracts_articles_without_semantic_markup(spark, sample):
    rows = sample("pages", "page_id", "html")
    url = "https://example.org/"
    semantic_tag_pattern = r'<(/?)(article|nav|footer|div class="ad")>'
    div_only_rows = [
        (page_id, url, re.sub(semantic_tag_pattern, r"<\1div>", page))
        for page_id, page in rows
    ]
    expected = [(page_id, url, get_article_text(page)) for page_id, page in rows]
    assert_same_rows(extract_main_text(pages(spark, div_only_rows)), expected)


def test_document_languages_accuracy_on_held_out_split(spark, small_export, sample):
    labels = dict(sample("documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, small_export).collect()
    held_out = {row.doc_id: row.lang_pred for row in predictions if row.held_out}
    assert held_out.keys() == {
        i for i in labels if zlib.crc32(str(i).encode()) % 5 == 0
    }
    assert sum(labels[i] == lang for i, lang in held_out.items()) >= 0.95 * len(
        held_out
    )


def test_repeated_passages(spark, small_export, sample):
    reference_rows = remove_repeats_brute_force(
        sample("documents", "doc_id", "text"), window=35
    )
    expected = [
        (*fields, sha256([cleaned_text], ""))
        for *fields, cleaned_text in reference_rows
    ]
    assert_same_rows(queries.repeated_passages(spark, small_export), expected)


def test_benchmark_leaks(spark, small_export, sample):
    docs = sample("documents", "doc_id", "text")
    items = sample("benchmark", "item_id", "text")
    expected = [
        (*fields, len(item_ids), sha256(item_ids, ","), is_contaminated)
        for *fields, item_ids, is_contaminated in find_contamination_brute_force(
            docs, items
        )
    ]
    assert_same_rows(queries.benchmark_leaks(spark, small_export), expected)


def write_corpus(spark, corpus_dir, rows, items):
    documents(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    benchmark_df = table(spark, items, item_id=pa.int64(), text=pa.string())
    benchmark_df.write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])))
        == []
    )


def test_pipeline_drops_bad_records_and_writes_token_store(spark, configure, tmp_path):
    rng = random.Random(1)
    store_path = str(tmp_path / "tokens")
    languages = ["aa", "bb"] * 20
    rows = [
        (n, generate_text(rng, lang, 200), lang, "web")
        for n, lang in enumerate(languages)
    ]
    rows += [(40 + n, generate_text(rng, "aa", 200), "aa", "books") for n in range(2)]
    question = generate_text(rng, "aa", 12)
    bad_texts = [
        None,
        "12 34",
        rows[0][1],
        " ".join(apply_random_edits(rng, rows[2][1].split(), 1)),
    ]
    bad_texts.append(f"{generate_text(rng, 'aa', 50)} {question}")
    rows += [(100 + n, text, "aa", "books") for n, text in enumerate(bad_texts)]
    rows += [rows[5], (None, rows[7][1], None, None)]

    configure({"spark.tillhouse.tokenStore": store_path})
    result_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, [(1, question)])
    )
    # The budget equals the 42 clean documents: both books appear three times, and 36 web pages fill the rest.
    doc_counts = Counter(row.doc_id for row in result_df.collect())
    assert (doc_counts.pop(40), doc_counts.pop(41)) == (3, 3)
    assert len(doc_counts) == doc_counts.total() == 36 and max(doc_counts) < 40
    assert_same_rows(result_df, read_tokens(spark, store_path, with_ids=False))
