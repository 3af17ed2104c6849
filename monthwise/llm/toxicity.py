"""Document toxicity scoring with a recurrent network over word and character n-gram embeddings.

Each text is split into overlapping word windows, and its score is the maximum window score. Training
uses the same max pooling: the loss compares a document's label with its highest-scoring window.

The network is a bidirectional GRU with attention pooling. Its inputs have the shape
(step, feature, window). Both directions are computed together: where an array has an axis of length two,
index 0 is the forward direction and index 1 is the backward direction.
"""

import itertools
import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    crc32,
    octet_length,
    xxhash64,
)

from monthwise.llm.batches import (
    WordBatch,
    to_python_list,
    strings_from_buffers,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    strings_to_buffers,
    slice_text_batches,
)
from monthwise.llm.frames import (
    bounded_sample,
    sanitize_text,
    configure_arrow_batch_size,
)
from monthwise.session import materialize, create_small_df

_GRAM_SIZES, _GRAM_BITS = (3, 5), 17
# Words in fewer training texts are out of vocabulary and identified only by their character n-grams.
_MIN_DOCUMENT_FREQUENCY = 3
_WINDOWS_AT_ONCE, _WORDS_AT_ONCE = 256, 2048
_INIT_SCALE = 0.05
# Non-ASCII quotation marks, dashes and other punctuation to trim from words.
_UNICODE_PUNCTUATION = "«»‹›“”„‘’‚¡¿…–—·"

Weights = dict[str, np.ndarray]


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model on 80% of the labels and score every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train_toxicity(documents, labels.filter(~is_held_out()))
    return model.score(documents).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def is_held_out() -> Column:
    """Return a predicate that selects the 20% of documents held out for testing."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


@dataclass(frozen=True)
class Training:
    """Model architecture and training hyperparameters.

    Training uses a hash-based sample of the labelled documents. Each label contributes at most
    ``max_documents`` distinct, untruncated texts totalling at most ``max_bytes`` bytes.

    To make the model learn character features too, each batch masks the word embeddings of a
    ``word_dropout`` fraction of its words and adds typos to a ``spelling_noise`` fraction.
    """

    window: int = 128
    overlap: int = 32
    embedding: int = 16
    units: int = 12
    max_documents: int = 5000
    max_bytes: int = 16_000_000
    steps: int = 250
    batch_documents: int = 48
    learning_rate: float = 0.03
    word_dropout: float = 0.3
    spelling_noise: float = 0.4
    seed: int = 42

    def __post_init__(self):
        if not 0 <= self.overlap < self.window:
            raise ValueError("Windows must be longer than their overlap.")


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier over word embeddings concatenated with pooled character n-gram embeddings.

    ``vocabulary`` maps words to embedding rows, with row 0 reserved for out-of-vocabulary words.
    ``log_odds`` corrects the logits for the true class prior.
    """

    settings: Training
    vocabulary: dict[str, int]
    weights: Weights
    log_odds: float

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each input row's id and a ``score`` from 0 to 1 that depends only on its text.

        Texts that are null, empty or have no letters or digits score 0. Long texts are scored in full,
        in bounded batches of windows. Ids may be null or duplicated, other columns are ignored,
        and empty input produces an empty result.
        """
        return docs.select(id_col, self._score_column(docs, text_col).alias("score"))

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows of ``docs`` that score below the threshold, preserving all columns."""
        return docs.filter(self._score_column(docs, text_col) < threshold)

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        windows = _WindowBatch(self, _words(texts))
        scores = np.zeros(len(texts))
        np.maximum.at(
            scores,
            windows.texts,
            sigmoid(windows.logits().astype(float) + self.log_odds),
        )
        return scores

    def _score_column(self, docs: DataFrame, text_col: str) -> Column:
        configure_arrow_batch_size(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("double")
        def score_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in slice_text_batches(
                pa.record_batch({"text": texts}) for texts in batches
            ):
                yield pa.array(broadcast_model.value.score_texts(batch["text"]))

        return score_toxicity(sanitize_text(text_col))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: Training = Training(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train the model on the documents labelled 0 or 1 in ``labels``.

    Null ids, other labels and texts without words are ignored. Identical texts are deduplicated and
    treated as toxic if any copy is labelled toxic. If either class has no examples, training is skipped and
    every text with words scores the smoothed toxic rate, which is below 0.5 if there are no toxic examples.
    """
    doc_id = col(id_col).cast("long").alias("id")
    texts = docs.select(doc_id, sanitize_text(text_col).alias("text")).withColumn(
        "key", xxhash64("text")
    )
    valid_labels = labels.select(
        doc_id, col(label_col).cast("long").alias("label")
    ).filter(col("label").isin(0, 1))
    labelled = materialize(
        texts.select("id", "key", octet_length("text").alias("bytes"))
        .join(valid_labels, "id")
        .groupBy("key")
        .agg(F.max("label").alias("label"), F.max("bytes").alias("bytes"))
    )
    num_clean, num_toxic = labelled.agg(
        count_if(col("label") == 0), count_if(col("label") == 1)
    ).first()
    label_by_key = {
        key: label
        for label, count in enumerate((num_clean, num_toxic))
        for key in _sample_keys(labelled.filter(col("label") == label), count, settings)
    }
    keys = create_small_df(
        docs.sparkSession, ([key] for key in label_by_key), "key long"
    )
    sample = (
        texts.drop("id")
        .join(broadcast(keys), "key", "left_semi")
        .distinct()
        .toArrow()
        .sort_by("key")
    )
    sample_labels = np.array(
        [label_by_key[key] for key in sample["key"].to_pylist()], np.int64
    )
    return fit_texts(
        sample["text"].combine_chunks(),
        sample_labels,
        settings,
        math.log((num_toxic + 1) / (num_clean + 2)),
    )


def fit_texts(
    texts: pa.Array, labels: np.ndarray, settings: Training, log_odds: float
) -> ToxicityModel:
    """Fit the model by minimising cross-entropy on class-balanced batches."""
    rng = np.random.default_rng(settings.seed)
    vocabulary, has_words = _build_vocabulary(texts)
    weights = initialize_weights(2 * settings.embedding, settings.units, rng)
    for name, num_rows in (("words", len(vocabulary) + 1), ("grams", 1 << _GRAM_BITS)):
        weights[name] = _INIT_SCALE * rng.standard_normal(
            (num_rows, settings.embedding), np.float32
        )
    model = ToxicityModel(settings, vocabulary, weights, log_odds)
    class_indices = [np.flatnonzero(has_words & (labels == label)) for label in (0, 1)]
    if not all(map(len, class_indices)):
        weights["output"][:] = 0
        return model
    optimizer = Adam(weights)
    for step in range(settings.steps):
        batch = np.concatenate(
            [
                rng.choice(indices, settings.batch_documents // 2)
                for indices in class_indices
            ]
        )
        words = _inject_typos(
            _rotate_texts(_words(texts.take(batch)), rng), settings.spelling_noise, rng
        )
        is_dropped = rng.random(len(words.vocabulary)) < settings.word_dropout
        learning_rate = settings.learning_rate * min(1, 2 - 2 * step / settings.steps)
        optimizer.step(
            *_WindowBatch(model, words, is_dropped).gradients(labels[batch]),
            learning_rate,
        )
    return model


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def initialize_weights(features: int, units: int, rng: np.random.Generator) -> Weights:
    bias = np.zeros((2, 3 * units, 1))
    # Initialize the update gate biases for memory timescales from two words to a full window.
    bias[:, :units, 0] = np.linspace(0, 5, units)
    weights = {
        "input": rng.normal(0, features**-0.5, (2, 3 * units, features)),
        "recurrent": rng.normal(0, 0.5 * units**-0.5, (2, 3 * units, units)),
        "bias": bias,
        "attention": rng.normal(0, 0.1, 2 * units),
        "output": rng.normal(0, 0.1, 2 * units),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """Forward pass over a batch of windows. ``mask`` is 1 for words and 0 for trailing padding."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        for_training: bool = False,
    ):
        self._weights = weights
        self._units = weights["recurrent"].shape[-1]
        self._steps = []
        self._inputs = _stack_bidirectional(inputs, inputs)
        self._mask = _stack_bidirectional(mask, mask)[:, :, None]
        units = self._units
        states = np.zeros((len(inputs) + 1, 2, units, inputs.shape[-1]), inputs.dtype)
        for step, prev_state in enumerate(states[:-1]):
            input_proj = weights["input"] @ self._inputs[step] + weights["bias"]
            state_proj = weights["recurrent"] @ prev_state
            gates = sigmoid(input_proj[:, : 2 * units] + state_proj[:, : 2 * units])
            update = gates[:, :units]
            reset = gates[:, units:]
            candidate_proj = state_proj[:, 2 * units :]
            candidate = np.tanh(input_proj[:, 2 * units :] + reset * candidate_proj)
            np.multiply(
                candidate + update * (prev_state - candidate),
                self._mask[step],
                out=states[step + 1],
            )
            if for_training:
                self._steps.append((update, reset, candidate_proj, candidate))
        self._previous = states[:-1]
        self._states = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
        attn_scores = np.where(mask > 0, weights["attention"] @ self._states, -np.inf)
        attention = np.exp(attn_scores - attn_scores.max(axis=0))
        self._attention = attention / attention.sum(axis=0)
        self._votes = weights["output"] @ self._states
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Compute the weight and input gradients using backpropagation through time."""
        weights, units = self._weights, self._units
        d_step_logits = self._attention * d_logits
        d_attn_scores = d_step_logits * (self._votes - self._pooled)
        d_states = weights["output"][:, None] * d_step_logits[:, None]
        d_states += weights["attention"][:, None] * d_attn_scores[:, None]
        d_states = _stack_bidirectional(d_states[:, :units], d_states[:, units:])

        d_input_proj = np.empty(
            (len(d_states), 2, 3 * units, len(d_logits)), d_states.dtype
        )
        d_state_proj = np.empty_like(d_input_proj)
        d_carry = 0
        for step, (update, reset, candidate_proj, candidate) in reversed(
            list(enumerate(self._steps))
        ):
            d_state = (d_states[step] + d_carry) * self._mask[step]
            d_candidate = d_state * (1 - update)
            d_candidate_preact = d_candidate * (1 - candidate * candidate)
            d_update = d_candidate * update * (self._previous[step] - candidate)
            d_candidate_proj = d_candidate_preact * reset
            d_reset = d_candidate_proj * candidate_proj * (1 - reset)
            np.concatenate(
                [d_update, d_reset, d_candidate_preact], axis=1, out=d_input_proj[step]
            )
            np.concatenate(
                [d_update, d_reset, d_candidate_proj], axis=1, out=d_state_proj[step]
            )
            d_carry = d_state * update + weights["recurrent"].mT @ d_state_proj[step]

        gradients = {
            "input": (d_input_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": (d_state_proj @ self._previous.mT).sum(axis=0),
            "bias": d_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
            "attention": np.einsum("suw,sw->u", self._states, d_attn_scores),
            "output": np.einsum("suw,sw->u", self._states, d_step_logits),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_inputs = weights["input"].mT @ d_input_proj
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) with sparse updates for the embedding ``rows`` in use.

    Standard Adam would update words with almost no attention weight as much as any other, overfitting the
    sample's rare words. To prevent this, each row's second moment has a floor based on its table's average.
    Tables also get weight decay (Loshchilov and Hutter, 2019), so only updates consistent across batches persist.
    """

    def __init__(self, weights: Weights):
        self._weights = weights
        self._steps = 0
        self._usual = dict.fromkeys(weights, 0.0)
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(
        self, gradients: Weights, rows: dict[str, np.ndarray], learning_rate: float
    ) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            indices, (exp_avg, exp_avg_sq), grad_sq = (
                rows.get(name, ...),
                self._moments[name],
                gradient * gradient,
            )
            exp_avg[indices] = first_moment = 0.9 * exp_avg[indices] + 0.1 * gradient
            exp_avg_sq[indices] = second_moment = (
                0.98 * exp_avg_sq[indices] + 0.02 * grad_sq
            )
            if name in rows:
                self._usual[name] += 0.02 * (
                    3 * float(grad_sq.mean()) - self._usual[name]
                )
                self._weights[name] *= 1 - learning_rate / 2
            denom = (
                np.sqrt((second_moment + self._usual[name]) / (1 - 0.98**self._steps))
                + 1e-9
            )
            self._weights[name][indices] -= (
                learning_rate / (1 - 0.9**self._steps) * first_moment / denom
            )


def _stack_bidirectional(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return np.stack([forward, backward[::-1]], axis=1)


class _WindowBatch:
    """Sliding windows and input embeddings for a batch of texts. Dropped words are treated as out of vocabulary."""

    def __init__(
        self,
        model: ToxicityModel,
        words: WordBatch,
        is_dropped: np.ndarray | bool = False,
    ):
        self._weights = model.weights
        self._width = model.settings.window
        self._words = words
        lengths = np.diff(words.offsets)
        stride = self._width - model.settings.overlap
        last_start = np.maximum(lengths - self._width, 0)
        num_windows = np.where(lengths > 0, -(-last_start // stride) + 1, 0)
        self.texts = np.repeat(np.arange(len(lengths)), num_windows)
        self._starts = words.offsets[self.texts] + np.minimum(
            concat_ranges(0 * last_start, num_windows) * stride, last_start[self.texts]
        )
        self._lengths = lengths[self.texts]

        word_ids = map(
            model.vocabulary.get, to_python_list(words.vocabulary), itertools.repeat(0)
        )
        self._word_rows = np.where(
            is_dropped, 0, np.fromiter(word_ids, np.int64, len(words.vocabulary))
        )
        self._table = np.tile(self._weights["words"].take(self._word_rows, axis=0), 2)
        for start in range(0, len(self._table), _WORDS_AT_ONCE):
            subword_vectors = _subword_embeddings(
                self._weights["grams"], words.vocabulary.slice(start, _WORDS_AT_ONCE)
            )
            self._table[start : start + _WORDS_AT_ONCE, model.settings.embedding :] = (
                subword_vectors
            )

    def logits(self) -> np.ndarray:
        logits = np.empty(len(self.texts), np.float32)
        for batch in np.array_split(
            np.argsort(self._lengths, kind="stable"),
            max(1, len(logits) // _WINDOWS_AT_ONCE),
        ):
            if len(batch):
                logits[batch] = ForwardPass(
                    self._weights, *self._inputs(batch)[1:]
                ).logits
        return logits

    def gradients(self, labels: np.ndarray) -> tuple[Weights, dict[str, np.ndarray]]:
        """Return mean cross-entropy gradients over each text's top-scoring window, and the embedding rows used."""
        by_score = np.lexsort([self.logits(), self.texts])
        codes, inputs, mask = self._inputs(
            by_score[np.cumsum(np.bincount(self.texts)) - 1]
        )
        network = ForwardPass(self._weights, inputs, mask, for_training=True)
        gradients, d_inputs = network.gradients(
            ((sigmoid(network.logits) - labels) / len(labels)).astype(np.float32)
        )
        used_codes, d_table = _sum_by_group(codes[mask > 0], d_inputs.mT[mask > 0])
        d_words, d_subwords = np.hsplit(d_table, 2)
        ngram_ids, counts = _char_ngram_indices(self._words.vocabulary.take(used_codes))
        d_positions = (d_subwords / np.sqrt(counts, dtype=np.float32)[:, None]).repeat(
            counts, axis=0
        )
        rows = {}
        rows["words"], gradients["words"] = _sum_by_group(
            self._word_rows[used_codes], d_words
        )
        rows["grams"], gradients["grams"] = _sum_by_group(
            ngram_ids.ravel(), np.tile(d_positions, (len(ngram_ids), 1))
        )
        return gradients, rows

    def _inputs(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        steps = np.arange(min(self._width, self._lengths[windows].max()))[:, None]
        codes = self._words.codes.take(self._starts[windows] + steps, mode="clip")
        return (
            codes,
            self._table.take(codes, axis=0).mT,
            (steps < self._lengths[windows]).astype(np.float32),
        )


def _char_ngram_indices(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-gram embedding indices with shape (size, position), and the position count per word.

    Words are padded as ``<word>>>``. N-grams start at the opening marker and at every character but the last.
    """
    max_size = max(_GRAM_SIZES)
    prefix, suffix, separator = (
        pa.scalar(marker, words.type) for marker in ("<", ">" * max_size, "")
    )
    padded = str(
        strings_to_buffers(
            pc.binary_join_element_wise(prefix, words, suffix, separator)
        )[0],
        "utf-8",
    )
    codepoints = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(words).to_numpy()
    counts = np.maximum(lengths, 1)
    positions = concat_ranges(lengths_to_offsets(lengths + 1 + max_size)[:-1], counts)
    hashes = np.uint32(0)
    ngram_ids = []
    for size in range(1, max_size + 1):
        hashes = (
            (hashes ^ hashes >> 15) + codepoints.take(positions + (size - 1))
        ) * np.uint32(0x9E3779B1)
        if size in _GRAM_SIZES:
            ngram_ids.append(hashes >> 32 - _GRAM_BITS)
    return np.array(ngram_ids), counts


def _subword_embeddings(table: np.ndarray, words: pa.Array) -> np.ndarray:
    """Sum each word's n-gram embeddings and divide by the square root of its length."""
    ngram_ids, counts = _char_ngram_indices(words)
    sums = np.add.reduceat(
        table.take(ngram_ids, axis=0).sum(axis=0), lengths_to_offsets(counts)[:-1]
    )
    return sums / np.sqrt(counts, dtype=np.float32)[:, None]


def _sample_keys(labelled: DataFrame, count: int, settings: Training) -> Iterator[int]:
    remaining_bytes = settings.max_bytes
    for row in bounded_sample(
        labelled, count, settings.max_documents, settings.seed
    ).collect():
        if row.bytes <= remaining_bytes:
            remaining_bytes -= row.bytes
            yield row.key


def _words(texts: pa.Array) -> WordBatch:
    """Tokenize texts into lowercase words with punctuation removed."""
    data, offsets = strings_to_buffers(texts)
    punctuation = string.punctuation.encode()
    cleaned = data.tobytes().translate(
        bytes.maketrans(punctuation, b" " * len(punctuation)).lower()
    )
    words = split_words(strings_from_buffers(np.frombuffer(cleaned, np.uint8), offsets))
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), _UNICODE_PUNCTUATION
    ).dictionary_encode()
    return WordBatch(
        normalized.dictionary, normalized.indices.to_numpy()[words.codes], words.offsets
    )


def _build_vocabulary(texts: pa.Array) -> tuple[dict[str, int], np.ndarray]:
    """Return embedding rows for words that meet the minimum document frequency, and a mask of texts with words."""
    doc_freq, has_words = Counter(), []
    for batch in slice_text_batches([pa.record_batch({"text": texts})]):
        words = _words(batch["text"])
        tokens = words.vocabulary.to_numpy(zero_copy_only=False)
        for codes in np.split(words.codes, words.offsets[1:-1]):
            doc_freq.update(set(tokens[codes].tolist()))
            has_words.append(len(codes) > 0)
    frequent_words = sorted(
        word for word, count in doc_freq.items() if count >= _MIN_DOCUMENT_FREQUENCY
    )
    return {word: row for row, word in enumerate(frequent_words, 1)}, np.array(
        has_words, bool
    )


def _rotate_texts(words: WordBatch, rng: np.random.Generator) -> WordBatch:
    """Rotate each text by a random word offset to vary its windows and avoid positional bias."""
    texts = np.split(words.codes, words.offsets[1:-1])
    return words._replace(
        codes=np.concatenate(
            [np.roll(codes, rng.integers(len(codes))) for codes in texts]
        )
    )


def _inject_typos(
    words: WordBatch, share: float, rng: np.random.Generator
) -> WordBatch:
    """Delete, duplicate, replace or insert one character in a ``share`` fraction of the distinct words."""
    tokens = to_python_list(words.vocabulary)
    indices = np.flatnonzero(rng.random(len(tokens)) < share).tolist()
    alphabet = "".join(tokens) or " "
    for i, (pos_draw, char_draw, edit_draw) in zip(
        indices, rng.integers(1 << 30, size=(len(indices), 3)).tolist()
    ):
        word = tokens[i]
        new_char = alphabet[char_draw % len(alphabet)]
        pos = pos_draw % max(len(word), 1)
        char = word[pos : pos + 1]
        tokens[i] = (
            word[:pos]
            + ("", 2 * char, new_char, char + new_char)[edit_draw % 4]
            + word[pos + 1 :]
        )
    return words._replace(vocabulary=pa.array(tokens, words.vocabulary.type))


def _sum_by_group(
    groups: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct group ids and the sum of the rows in each group."""
    order = np.argsort(groups)
    group_starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
    return groups[order[group_starts]], np.add.reduceat(
        rows.take(order, axis=0), group_starts
    )
