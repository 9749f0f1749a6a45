"""End-to-end tests from raw documents to packed sequences. The credential used here is fake."""

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from slotsync.llm.stages import TOKENIZER_FILE
from tests.llm.corpora import DOCS_SCHEMA, make_corpus, make_edge_case_docs, random_text
from tests.rows import make_df, values

SCHEMA = f"{DOCS_SCHEMA}, source string, lang string, n_chars bigint"


def write_data_dir(spark, data_dir, rows, trusted):
    make_corpus(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    labels = make_df(
        spark, "doc_id bigint, quality int, toxic int", [(n, 1, 0) for n in trusted]
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_rows = [(n, random_text(n, 150), "a" if n < 76 else "b") for n in range(80)]
    dirty_rows = [
        (100, random_text(100, 150).replace(" ", " | "), "b"),
        (101, "too short", "b"),
        (102, random_text(79, 150).replace(" ", "\n"), "b"),
        (103, f"{random_text(103, 150)} token=a1b2c3d4e5", "b"),
    ]
    packed_df = corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, clean_rows + dirty_rows, range(60))
    )
    rows = packed_df.collect()
    doc_counts = Counter(row.doc_id for row in rows if row.piece == 0)
    assert {n: doc_counts[n] for n in doc_counts if n >= 76} == dict.fromkeys(
        [76, 77, 78, 79, 103], 3
    )
    assert doc_counts.total() == 81

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    texts = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1]) for row in rows
    }
    assert texts.pop(103) == f"{random_text(103, 150)} token=[SECRET]"
    assert all(text == random_text(doc_id, 150) for doc_id, text in texts.items())


def test_keeps_one_copy_of_heavily_duplicated_unlabelled_document(spark, tmp_path):
    rows = [(n, random_text(min(n, 200), 150), "a") for n in range(300)]
    data_dir = write_data_dir(spark, tmp_path, rows, trusted=range(150))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, data_dir)
    assert values(docs, "doc_id") == list(range(201))


@pytest.mark.parametrize("rows", [make_edge_case_docs(), []], ids=["odd", "empty"])
def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path, rows):
    data_dir = write_data_dir(spark, tmp_path, rows, trusted=[])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result = stage(spark, docs, data_dir)
        assert result.dtypes == docs.dtypes
        assert set(values(result, "doc_id", "text")) <= set(rows)
    assert pack(spark, docs, data_dir).filter("piece = 0").count() == len(rows)
