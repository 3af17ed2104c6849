"""Detect credentials in text: a high-recall regex finds candidates and a random forest filters out false positives."""

import math
import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from monthwise.llm.batches import to_python_list, slice_text_batches
from monthwise.llm.frames import (
    bounded_sample,
    sanitize_text,
    configure_arrow_batch_size,
)
from monthwise.llm.secret_examples import generate_synthetic_examples
from monthwise.session import materialize, create_small_df
from monthwise.sources import storage

CONTEXT_CHARS = 48
_NEIGHBOURS, _WORD_SLOTS = 4, 4096
_CONTEXT_COLUMNS = ("_name", "_neighbours", "_path")
_SHORTEST_WORD, _LONGEST_WORD = 3, 12
# Matches a password in a URL, any value assigned to a name, or a long run of characters typical of keys.
_CANDIDATE_PATTERN = re.compile(
    r"""://[^\s:@/]++:(?P<login>[^\s@/]++)@"""
    r"""|[=:][ \t]*+["']?(?!//)(?P<assigned>[^\s"',;=:]++(?:={1,2}(?![^\s"',;]))?)"""
    r"""|(?<![A-Za-z0-9+/_-])(?P<bare>[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?!\S))?)"""
)
# A plain word or number, which can be treated as a non-secret in the corpus without manual labelling.
_PLAIN_VALUE_PATTERN = "^([A-Z]?[a-z]+|[A-Z]+|[0-9-]+)$"
_HOST_CHARS = 400
_CHAR_CLASSES = "aA0_"
_FINDING_SCHEMA = "id long, path string, start long, end long, value string, before string, after string"
_EXAMPLE_SCHEMA = (
    "doc_id long, kind string, is_secret boolean, path string, text string,"
    " line_start int, value_start int, value_end int, line_end int"
)


def secret_findings(
    spark: SparkSession, data_dir: str, labelled_path: str | None = None
) -> DataFrame:
    """Train a scanner and scan every document for secrets, using the ``source`` column as the path.

    ``labelled_path`` is an optional Parquet table of labelled findings to add to the synthetic training data.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    findings = generate_synthetic_findings(documents, "source")
    if labelled_path:
        findings = findings.unionByName(
            spark.read.parquet(labelled_path), allowMissingColumns=True
        )
    return SecretScanner.train(findings, common_words(documents)).scan(
        documents, "source"
    )


def generate_synthetic_findings(
    docs: DataFrame,
    path_col: str | None = None,
    num_lines: int = 8000,
    max_docs: int = 2000,
    seed: int = 42,
) -> DataFrame:
    """Return labelled candidates and their ``kind`` from ``num_lines`` synthetic lines embedded in corpus excerpts.

    One excerpt is taken from each of up to ``max_docs`` documents, sampled by hash. Plain words and numbers in
    the excerpts are labelled as non-secrets, and their other candidates stay unlabelled. If the corpus is empty,
    only the synthetic lines are used.
    """
    text = sanitize_text("text")
    path = sanitize_text(path_col) if path_col else lit("")
    start = (
        pmod(xxhash64(text), greatest(F.length(text) - _HOST_CHARS, lit(1))).cast("int")
        + 1
    )
    excerpts = docs.select(
        "doc_id", path.alias("path"), substring(text, start, _HOST_CHARS).alias("text")
    )
    sample = [
        row[1:]
        for row in bounded_sample(excerpts, docs.count(), max_docs, seed).collect()
    ]
    rows = (
        (doc_id, *example)
        for doc_id, example in enumerate(
            generate_synthetic_examples(sample, num_lines, seed)
        )
    )
    examples = materialize(create_small_df(docs.sparkSession, rows, _EXAMPLE_SCHEMA))

    def overlaps(span: str) -> Column:
        return (col("start") < col(f"{span}_end")) & (col("end") > col(f"{span}_start"))

    label = when(overlaps("value"), col("is_secret")).when(
        overlaps("line") | col("value").rlike(_PLAIN_VALUE_PATTERN), False
    )
    kind = when(overlaps("line"), col("kind")).otherwise("corpus").alias("kind")
    candidates = find_candidates(examples, "path")
    joined = candidates.join(examples.drop("path", "text"), "doc_id")
    return materialize(
        joined.select(*candidates.columns, kind, label.alias("is_secret"))
    )


def common_words(
    docs: DataFrame, count: int = 30_000, text_col: str = "text"
) -> list[str]:
    """Return the ``count`` most frequent lower-cased alphabetic words across all documents.

    Ties are broken alphabetically. A histogram of at most 253 frequency bins prunes words that are too
    rare to qualify, so that the final sort does not take ``count`` words from every partition.
    """

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 8 << 20):
            words, freqs = pc.value_counts(
                pc.ascii_split_whitespace(pc.ascii_lower(batch["text"])).values
            ).flatten()
            is_word = pc.match_substring_regex(
                words, f"^[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}$"
            )
            yield pa.record_batch({"word": words, "uses": freqs}).filter(is_word)

    configure_arrow_batch_size(docs.sparkSession)
    counts = docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
        count_words, "word string, uses long"
    )
    totals = materialize(counts.groupBy("word").agg(F.sum("uses").alias("uses")))
    freq_bin, min_bin, remaining = floor(4 * log2("uses")), 0, count
    for min_bin, num_words in sorted(
        totals.groupBy(freq_bin).count().collect(), reverse=True
    ):
        remaining -= num_words
        if remaining <= 0:
            break
    return [
        row.word
        for row in totals.filter(freq_bin >= min_bin)
        .orderBy(desc("uses"), "word")
        .take(count)
    ]


def find_candidates(
    docs: DataFrame,
    path_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per candidate: ``doc_id``, ``path``, ``start``, ``end``, ``value``, ``before`` and ``after``.

    ``before`` and ``after`` hold the surrounding text. Offsets are in code points, with ``end`` exclusive.
    Assigned values have no minimum length. Null texts, empty texts and empty tables yield no candidates, and
    very long texts are searched in full. A null path becomes an empty string, and duplicate rows yield duplicate
    candidates. Other columns are ignored. Label the result with ``is_secret`` to train a scanner.
    """

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            matches = [
                (i, *match)
                for i, text in enumerate(to_python_list(batch["text"]))
                for match in _candidates(text)
            ]
            if matches:
                row_indices, *columns = map(pa.array, zip(*matches))
                names = ["id", "path", "start", "end", "value", "before", "after"]
                yield pa.record_batch(
                    [
                        batch["id"].take(row_indices),
                        batch["path"].take(row_indices),
                        *columns,
                    ],
                    names,
                )

    configure_arrow_batch_size(docs.sparkSession)
    inputs = docs.select(
        col(id_col).cast("long").alias("id"),
        (sanitize_text(path_col) if path_col else lit("")).alias("path"),
        sanitize_text(text_col).alias("text"),
    )
    return inputs.mapInArrow(search_batches, _FINDING_SCHEMA).withColumnRenamed(
        "id", "doc_id"
    )


@dataclass(frozen=True)
class SecretScanner:
    """A random forest over a candidate's length, character transitions, dictionary coverage, path and nearby words.

    Words are encoded as naive Bayes probabilities of a secret, with one model each for the assigned name,
    the neighbouring words and the path. A single tree split can therefore cover any number of predictive names.
    """

    forest: PipelineModel
    dictionary: frozenset[str]

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        dictionary: Collection[str],
        max_findings: int = 10_000,
        trees: int = 40,
        max_depth: int = 10,
        seed: int = 42,
    ) -> "SecretScanner":
        """Train on findings with ``value``, ``before``, ``after``, ``path`` and a boolean ``is_secret``.

        Uses at most ``max_findings`` distinct findings per label, sampled by hash. Unlabelled findings are
        ignored and other nulls become empty strings. Raises ValueError if either label has too few findings.
        """
        labelled = findings.select(
            *_inputs(), col("is_secret").cast("int").alias("label")
        )
        counts = labelled.agg(
            *(count_if(col("label") == label) for label in (0, 1))
        ).first()
        negatives, positives = (
            bounded_sample(
                labelled.filter(col("label") == label), count, max_findings, seed
            )
            for label, count in enumerate(counts)
        )
        sample = materialize(
            _add_features(negatives.union(positives).distinct(), frozenset(dictionary))
        )
        # Fit naive Bayes on a separate split: label leakage would make the forest overestimate its reliability.
        is_bayes_split = pmod(xxhash64("value", "before"), 3) == 0
        if sample.select(is_bayes_split, "label").distinct().count() < 4:
            raise ValueError(
                "Training needs several findings that are secrets and several that are not."
            )
        bayes_pipeline = Pipeline(
            stages=[
                stage
                for context in _CONTEXT_COLUMNS
                for stage in _build_naive_bayes_stages(context)
            ]
        )
        stages = [
            *bayes_pipeline.fit(sample.filter(is_bayes_split)).stages,
            VectorAssembler(
                inputCols=[
                    "_shape",
                    *(f"{context}_odds" for context in _CONTEXT_COLUMNS),
                ],
                outputCol="features",
            ),
            RandomForestClassifier(
                numTrees=trees,
                maxDepth=max_depth,
                featureSubsetStrategy="onethird",
                seed=seed,
            ),
        ]
        return cls(
            Pipeline(stages=stages).fit(sample.filter(~is_bayes_split)),
            frozenset(dictionary),
        )

    def judge(self, candidates: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Classify candidates, adding or replacing the ``probability`` and ``is_secret`` columns."""
        row = struct(
            *(
                col(name)
                for name in candidates.columns
                if name not in ("probability", "is_secret")
            )
        )
        inputs = candidates.select(row.alias("row"), *_inputs())
        probability = vector_to_array("probability")[1]
        scored = self.forest.transform(_add_features(inputs, self.dictionary))
        return scored.select(
            "row.*",
            probability.alias("probability"),
            (probability >= threshold).alias("is_secret"),
        )

    def scan(
        self, docs: DataFrame, path_col: str | None = None, threshold: float = 0.5
    ) -> DataFrame:
        """Return the secrets in ``docs`` as ``doc_id``, ``start``, ``end``, ``value_sha256`` and ``probability``.

        Raw values are omitted so that the result can be shared.
        """
        secrets = self.judge(find_candidates(docs, path_col), threshold).filter(
            col("is_secret")
        )
        return secrets.select(
            "doc_id",
            "start",
            "end",
            sha2("value", 256).alias("value_sha256"),
            "probability",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        version_path = storage.next_version_path(spark, path)
        self.forest.save(f"{version_path}/forest")
        words = create_small_df(
            spark, ([word] for word in sorted(self.dictionary)), "word string"
        )
        words.write.parquet(f"{version_path}/dictionary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SecretScanner":
        version_path = storage.require_version_path(spark, path, "dictionary/_SUCCESS")
        words = spark.read.parquet(f"{version_path}/dictionary").collect()
        return cls(
            PipelineModel.load(f"{version_path}/forest"),
            frozenset(row.word for row in words),
        )


def extract_shape_features(value: str, dictionary: Collection[str]) -> list[float]:
    """Return the value's length, entropy, dictionary coverage and character bigram ratios.

    The ratios cover repeated characters, consecutive code points and each character class transition.
    """
    length = max(len(value), 1)
    entropy = -sum(
        count / length * math.log2(count / length) for count in Counter(value).values()
    )
    classes = [
        (
            "a"
            if char.islower()
            else "A" if char.isupper() else "0" if char.isdigit() else "_"
        )
        for char in value
    ]
    transitions = Counter(zip(classes, classes[1:]))
    deltas = Counter(
        ord(second) - ord(first) for first, second in zip(value, value[1:])
    )
    counts = [_count_dictionary_chars(value.lower(), dictionary), deltas[0], deltas[1]]
    counts += [
        transitions[first, second]
        for first in _CHAR_CLASSES
        for second in _CHAR_CLASSES
    ]
    return [float(len(value)), entropy, *(count / length for count in counts)]


def _count_dictionary_chars(value: str, dictionary: Collection[str]) -> int:
    """Count the characters covered by at least one dictionary word."""
    covered = last_end = 0
    for start in range(len(value)):
        ends = range(
            min(start + _LONGEST_WORD, len(value)),
            max(last_end, start + _SHORTEST_WORD - 1),
            -1,
        )
        if end := next((end for end in ends if value[start:end] in dictionary), None):
            covered = covered + end - max(start, last_end)
            last_end = end
    return covered


def _candidates(text: str) -> Iterator[tuple[int, int, str, str, str]]:
    for match in _CANDIDATE_PATTERN.finditer(text):
        start, end = match.span(match.lastgroup)
        yield start, end, text[start:end], text[
            max(0, start - CONTEXT_CHARS) : start
        ], text[end : end + CONTEXT_CHARS]


def _inputs() -> list[Column]:
    return [
        sanitize_text(name).alias(name) for name in ("value", "before", "after", "path")
    ]


def _build_naive_bayes_stages(column: str) -> tuple[HashingTF, NaiveBayes]:
    output_cols = {
        "probabilityCol": f"{column}_odds",
        "rawPredictionCol": f"{column}_raw",
        "predictionCol": f"{column}_guess",
    }
    hashing_tf = HashingTF(
        inputCol=column,
        outputCol=f"{column}_slots",
        numFeatures=_WORD_SLOTS,
        binary=True,
    )
    return hashing_tf, NaiveBayes(featuresCol=f"{column}_slots", **output_cols)


def _add_features(findings: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """Add the ``_shape`` feature vector and a token array for each of ``_CONTEXT_COLUMNS``."""

    @arrow_udf("array<double>")
    def shape_udf(values: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_shape_features(value, dictionary)
                for value in to_python_list(values)
            ],
            pa.list_(pa.float64()),
        )

    def tokenize(column: str, pattern: str = "[a-z]+|[=:@]") -> Column:
        return regexp_extract_all(
            lower(regexp_replace(column, "(?<=[a-z])(?=[A-Z])", " ")), lit(pattern), 0
        )

    # The last word of a name is the most predictive: db_password is a secret, but password_length is not.
    name = tokenize("before", r"""[a-z]+(?=[0-9"' \t]*[=:]["' \t]*$)""")
    prefix_separator = regexp_extract_all(
        "value", lit("^[a-z]{2,8}([_-])(?:[a-z]+_)?[A-Za-z0-9]{20}"), 1
    )
    following = transform(
        F.slice(tokenize("after"), 1, _NEIGHBOURS // 2),
        lambda word: concat(lit("after "), word),
    )
    preceding = F.slice(reverse(tokenize("before")), 1, _NEIGHBOURS)
    contexts = (
        concat(name, prefix_separator),
        concat(preceding, following),
        tokenize("path"),
    )
    metadata = {"ml_attr": {"num_attrs": len(extract_shape_features("", dictionary))}}
    shape_vector = array_to_vector(shape_udf("value")).alias(
        "_shape", metadata=metadata
    )
    return findings.select("*", shape_vector).withColumns(
        dict(zip(_CONTEXT_COLUMNS, contexts))
    )
