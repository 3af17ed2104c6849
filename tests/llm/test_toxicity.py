"""Test the toxicity RNN's gradients, held-out accuracy and sliding-window scoring."""

import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from monthwise.llm import toxicity
from monthwise.llm.toxicity import (
    ForwardPass,
    Training,
    initialize_weights,
    toxicity_scores,
    train_toxicity,
)
from tests.llm.support import CONFLICTING_COLUMN_NAMES, documents, prose, table
from tests.support import read_rows, sample_data_dir

SMALL_TRAINING_CONFIG = Training(window=16, overlap=4, batch_documents=16)
# Nonsense words used as placeholders for insults.
INSULTS = ["blorgish", "snarfle", "grumpus"]


def text(seed, num_words, num_insults=0):
    return " ".join(
        [
            *prose(seed, num_words),
            *(INSULTS[(seed + i) % 3] for i in range(num_insults)),
        ]
    )


def labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, text(i, 10 + i % 30, 2 * (i % 4 == 0))) for i in range(200)] + [
        (200, None),
        (201, "?!"),
        (None, "x"),
    ]
    label_rows = [(i, int(i % 4 == 0)) for i in range(202)] + [
        (1, None),
        (None, 1),
        (2, 7),
        (999, 1),
    ]
    return train_toxicity(
        documents(spark, rows * 2), labels(spark, label_rows * 2), SMALL_TRAINING_CONFIG
    )


@pytest.fixture(scope="module")
def sample(spark):
    """Return the job's output on the sample corpus, its trained model, and the held-out clean and toxic texts by ID."""
    data_dir, models = sample_data_dir("sf0.1"), []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            toxicity,
            "train_toxicity",
            lambda *args: models.append(train_toxicity(*args)) or models[0],
        )
        rows = toxicity_scores(spark, data_dir).collect()
    text_by_id = {
        row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")
    }
    assert sorted(row.doc_id for row in rows) == sorted(text_by_id)
    held_out_labels = [
        row
        for row in read_rows(data_dir, "labels")
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    texts_by_class = [
        {
            row["doc_id"]: text_by_id[row["doc_id"]]
            for row in held_out_labels
            if row["toxic"] == label
        }
        for label in (0, 1)
    ]
    return rows, models[0], *texts_by_class


def flagged_fraction(model, texts):
    return np.mean(model.score_texts(pa.array(texts)) >= 0.5)


def reference_embedding(model, word):
    bucket_ids, padded_word = [], f"<{word}>>>>>"
    for ngram in (
        padded_word[start : start + size]
        for start in range(len(word))
        for size in (3, 5)
    ):
        hash_value = 0
        for char in ngram:
            hash_value = (
                ((hash_value ^ hash_value >> 15) + ord(char)) * 0x9E3779B1 % 2**32
            )
        bucket_ids.append(hash_value >> 15)
    subword_embedding = (
        model.weights["grams"][bucket_ids].sum(axis=0) / len(word) ** 0.5
    )
    return np.append(
        model.weights["words"][model.vocabulary.get(word, 0)], subword_embedding
    )


def reference_hidden_states(weights, direction, inputs):
    state = np.zeros(weights["recurrent"].shape[-1])
    for vector in inputs:
        input_proj = np.split(
            weights["input"][direction] @ vector + weights["bias"][direction, :, 0], 3
        )
        hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        yield (
            state := update * state
            + (1 - update) * np.tanh(input_proj[2] + reset * hidden_proj[2])
        )


def reference_score(model, words):
    """Compute the toxicity score without batching, one window and one word at a time."""
    weights = model.weights
    window_size = model.settings.window
    logits = []
    last_start = max(len(words) - window_size, 0)
    for start in [
        *range(0, last_start, window_size - model.settings.overlap),
        last_start,
    ]:
        inputs = [
            reference_embedding(model, word)
            for word in words[start : start + window_size]
        ]
        states = np.hstack(
            [
                [*reference_hidden_states(weights, 0, inputs)],
                [*reference_hidden_states(weights, 1, inputs[::-1])][::-1],
            ]
        )
        pooled = np.average(
            states, axis=0, weights=np.exp(states @ weights["attention"])
        )
        logits.append(pooled @ weights["output"] + weights["output_bias"][0])
    return 1 / (1 + np.exp(-max(logits) - model.log_odds))


def test_scores_match_unbatched_reference(spark, model):
    texts = [
        f"{text(700 + n, n, n % 3)} {text(800 + n, n % 7)}".strip()
        for n in range(1, 60)
    ]
    scores = [
        row.score
        for row in model.score(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]
    assert scores == pytest.approx(
        [reference_score(model, doc_text.split()) for doc_text in texts], rel=1e-3
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in initialize_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = 1.0 * (np.arange(5)[:, None] < [5, 3, 1, 4])
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = ForwardPass(
        weights, inputs, mask, for_training=True
    ).gradients(logit_grads)
    for values, gradient in [
        *((weights[name], weight_grads[name]) for name in weights),
        (inputs, input_grads),
    ]:
        for index in np.ndindex(values.shape):
            baseline = ForwardPass(weights, inputs, mask).logits @ logit_grads
            values[index] += 1e-7
            delta = ForwardPass(weights, inputs, mask).logits @ logit_grads - baseline
            values[index] -= 1e-7
            assert delta / 1e-7 == pytest.approx(gradient[index], abs=1e-5)


def test_classifies_held_out_documents_accurately(sample):
    rows, _, clean_texts, toxic_texts = sample
    predictions = {row.doc_id: row.predicted for row in rows if row.held_out}
    assert np.mean([predictions[doc_id] for doc_id in toxic_texts]) > 0.85
    assert np.mean([predictions[doc_id] for doc_id in clean_texts]) < 0.02
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize(
    "respell", [lambda word: word + "s", lambda word: word[:3] + word[2:]]
)
def test_flags_most_toxic_texts_with_spelling_variants(sample, respell):
    _, trained_model, clean_texts, toxic_texts = sample
    # Generate a synthetic spelling variant of every word that is rare in clean texts.
    word_counts = Counter(re.findall(r"\w+", " ".join(clean_texts.values()).lower()))
    texts = [
        re.sub(
            r"\w+",
            lambda m: m[0] if word_counts[m[0]] > 3 else respell(m[0]),
            t.lower(),
        )
        for t in toxic_texts.values()
    ]
    assert flagged_fraction(trained_model, texts) > 0.6


def test_scores_depend_on_embeddings(sample):
    _, trained_model, clean_texts, toxic_texts = sample

    def compute_flag_rate_gap(*ablated_names):
        ablated_model = replace(
            trained_model,
            weights=trained_model.weights
            | {name: 0 * trained_model.weights[name] for name in ablated_names},
        )
        return flagged_fraction(ablated_model, toxic_texts.values()) - flagged_fraction(
            ablated_model, clean_texts.values()
        )

    assert (
        compute_flag_rate_gap("words") > 0.6
        and compute_flag_rate_gap("words", "grams") < 0.05
    )


def test_scores_every_window_of_long_text(spark, model):
    filler = text(900, 150_000)
    rows = [
        (0, filler),
        (1, f"{filler} SNARFLE, “grumpus”!"),
        (2, f"snarfle grumpus {filler}"),
    ]
    rows += [
        (10 + offset, f"{text(901, offset, 2)} {text(902, 40)}") for offset in range(30)
    ]
    scores = dict(model.score(documents(spark, rows)).collect())
    assert scores.pop(0) < 0.5 <= min(scores.values())


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, " ?! "),
        (None, text(903, 5)),
        (4, text(903, 5)),
        (4, text(903, 5)),
    ]
    docs_df = documents(spark, [*clean_rows, (5, "x" * 300_000), (4, text(904, 5, 2))])
    scores = [row.score for row in model.score(docs_df).collect()]
    assert scores[:3] == [0, 0, 0] and scores[3:6] == pytest.approx(
        [scores[3]] * 3, rel=1e-4
    )
    assert model.drop_toxic(docs_df).collect()[:-1] == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in clean_rows
    ]
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("known", [[], [(1, 0)]])
def test_model_trained_without_toxic_examples_drops_no_rows(spark, known):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    assert (
        train_toxicity(docs_df, labels(spark, known), SMALL_TRAINING_CONFIG)
        .drop_toxic(docs_df)
        .count()
        == 2
    )


def test_training_sample_size_is_capped(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit_texts", lambda texts, targets, *_: (len(texts), targets.sum())
    )
    docs_df = documents(spark, [(i, text(i, 5)) for i in range(100)])
    assert train_toxicity(
        docs_df,
        labels(spark, [(i, i % 2) for i in range(100)]),
        Training(max_documents=7),
    ) == (14, 7)
