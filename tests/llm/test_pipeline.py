from __future__ import annotations

import inspect
import random
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, SCHEMAS, write_corpus
from tillhouse.llm import jobs
from tillhouse.llm.corpus import read_table
from tillhouse.scratch import materialize

JOBS = [
    job
    for _, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
]


def test_pipeline_filters_deduplicates_and_redacts_without_changing_clean_documents(
    spark, tmp_path, library
):
    rng = random.Random(0)
    texts = {
        doc_id: " ".join(f"w{rng.randrange(300)}" for _ in range(600))
        for doc_id in range(200)
    }
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in texts]
    # The toxic word and the password are synthetic test data.
    docs = [
        (i, texts[i] + " blork" * toxic, rng.choice(["a", "b", None]))
        for i, toxic in labels
    ]
    docs += [
        docs[1],
        (300, texts[2].upper()),
        (301, texts[3] + " more"),
        (302, "my password: hunter22 ok"),
    ]
    docs += [
        (303, None),
        (304, ""),
        (305, EDGE_CASE_TEXTS[-1]),
        (None, "a text without an id"),
    ]
    corpus_dir = write_corpus(tmp_path, documents=docs, labels=labels)

    stage_df = input_df = read_table(spark, corpus_dir, "documents")
    for _, stage in corpus_pipeline.STAGES:
        assert stage_df.dtypes == input_df.dtypes
        stage_df = materialize(stage(spark, stage_df, corpus_dir))
    token_ids_by_doc = defaultdict(list)
    for segment in stage_df.orderBy("start").collect():
        token_ids_by_doc[segment.doc_id] += np.frombuffer(
            segment.packed_ids, "<u4"
        ).tolist()

    expected = {doc_id: texts[doc_id] for doc_id, toxic in labels if not toxic}
    expected |= {
        302: "my password: [REDACTED] ok",
        303: "",
        305: EDGE_CASE_TEXTS[-1],
        None: "a text without an id",
    }
    assert {
        doc_id: library.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize(
    "job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_tables_produce_no_rows(spark, tmp_path, job):
    assert (
        job(spark, write_corpus(tmp_path, **dict.fromkeys(SCHEMAS, ()))).collect() == []
    )
