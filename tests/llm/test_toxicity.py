from __future__ import annotations

import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, write_corpus
from tests.support import collect_sorted_rows, sample_shop_path
from tillhouse.llm import jobs, toxicity
from tillhouse.llm.corpus import read_table
from tillhouse.llm.ngrams import extract_hashed_features

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ("blork", "znarf", "gnëpp")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def make_labelled_texts(count: int) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(count)]
    return [
        (
            i,
            f"{random_text(rng, 30)} {rng.choice(TOXIC_WORDS) * toxic} {random_text(rng, 30)}",
        )
        for i, toxic in labels
    ], labels


def test_extracts_distinct_unigrams_stems_bigrams_and_skip_grams_per_text():
    texts = [
        "a b c d a b",
        "",
        "A, b “c”—d; A B!",
        "d",
        "ÜBER über c d",
        "überall übel",
        "überalt 日本語の本",
        "日本語の",
    ]
    features, offsets = extract_hashed_features(pa.array(texts), 24)
    actual_features = [set(part) for part in np.split(features, offsets[1:-1])]
    tokenized_texts = [re.findall(r"\w+", text.lower()) for text in texts]
    expected_features = [
        {
            *words,
            *((a, b, gap) for gap in (1, 2, 3) for a, b in zip(words, words[gap:])),
        }
        for words in tokenized_texts
    ]
    for text_features, words in zip(expected_features, tokenized_texts):
        text_features.update(
            ("stem", word[:length])
            for word in words
            for length in (4, 6)
            if len(word) >= length
        )
    assert [[len(a & b) for b in actual_features] for a in actual_features] == [
        [len(a & b) for b in expected_features] for a in expected_features
    ]


def test_ftrl_applies_l1_threshold_and_per_coordinate_learning_rate():
    ftrl = toxicity.Ftrl(alpha=0.5, beta=1, l1=1, l2=0)
    state = ftrl.updated(np.zeros((2, 2)), np.array([1.0, 4.0]), 1)
    assert state.tolist() == [[-0.5, -2], [0.25, 4]]
    assert ftrl.weights(state).tolist() == [0, pytest.approx((2 - 1) / ((1 + 2) / 0.5))]


def test_held_out_accuracy_on_sample_data(spark):
    scores_df = jobs.toxicity_scores(spark, sample_shop_path("sf0.1")).filter(
        "held_out"
    )
    labelled_df = scores_df.join(
        read_table(spark, sample_shop_path("sf0.1"), "labels"), "doc_id"
    )
    score, predicted, toxic = np.array(
        labelled_df.select("score", "predicted", "toxic").collect()
    ).T
    assert (score[toxic == 1, None] > score[toxic == 0]).mean() > 0.97
    assert predicted[toxic == 1].mean() > 0.85 and predicted[toxic == 0].mean() < 0.01


def test_scores_full_texts_without_held_out_label_leakage(spark, tmp_path):
    docs, labels = make_labelled_texts(400)
    docs += [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (2000, f"{EDGE_CASE_TEXTS[-1]} BLORK!"),
        (None, "znarf"),
        docs[0],
    ]
    labels += [(None, 1), (1000, None), labels[0], (5000, 1)]
    flipped_labels = [
        (i, 1 - toxic if i and i < 400 and is_held_out(i) else toxic)
        for i, toxic in labels
    ]
    baseline_scores, flipped_label_scores = (
        collect_sorted_rows(
            jobs.toxicity_scores(
                spark,
                write_corpus(tmp_path / name, documents=docs, labels=input_labels),
            )
        )
        for name, input_labels in (("honest", labels), ("misled", flipped_labels))
    )
    assert baseline_scores == flipped_label_scores and len(baseline_scores) == len(docs)
    assert {doc_id for doc_id, _, _, predicted in baseline_scores if predicted} == {
        None,
        2000,
        *range(0, 400, 5),
    }
    assert all(
        0 <= score <= 1 and held_out == is_held_out(doc_id)
        for doc_id, held_out, score, _ in baseline_scores[1:]
    )


def test_detects_unseen_variants_of_toxic_words(spark, tmp_path):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    docs = [
        (
            i,
            f"{random_text(rng, 30)} {f'{TOXIC_WORDS[2]}{i}' * toxic} {random_text(rng, 30)}",
        )
        for i, toxic in labels
    ]
    scores_df = jobs.toxicity_scores(
        spark, write_corpus(tmp_path, documents=docs, labels=labels)
    )
    assert collect_sorted_rows(scores_df, "doc_id", "predicted") == labels


def test_distributed_training_on_capped_sample_produces_sparse_model(spark, tmp_path):
    docs, labels = make_labelled_texts(10_000)
    corpus_dir = write_corpus(tmp_path, documents=docs, labels=labels)
    docs_df = read_table(spark, corpus_dir, "documents")
    model = toxicity.train(
        docs_df, read_table(spark, corpus_dir, "labels"), max_examples=9000, epochs=2
    )
    assert len(model.features) < 200
    non_toxic_df = toxicity.drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns and collect_sorted_rows(
        non_toxic_df, "doc_id"
    ) == [(i,) for i, toxic in labels if not toxic]


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(0, 0), (1, 0)], 1 / 4)])
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, tmp_path, labels, score
):
    corpus_dir = write_corpus(
        tmp_path, documents=[(0, "some text"), (1, None)], labels=labels
    )
    assert [
        math.isclose(row.score, score)
        for row in jobs.toxicity_scores(spark, corpus_dir).collect()
    ] == [True, True]


def test_single_toxic_example_produces_bias_only_model(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(0, "blork"), (1, ""), (2, "blork")],
        labels=[(0, 1), (1, 0)],
    )
    assert (
        len({row.score for row in jobs.toxicity_scores(spark, corpus_dir).collect()})
        == 1
    )
