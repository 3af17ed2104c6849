"""Pipeline that converts raw documents into token files for training.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages
except the last preserve their input columns, regardless of column names. Null or empty texts pass the
filters and are tokenized as a single end-of-document token. Long texts are not truncated, and empty input
produces empty output. See each operator's docstring for how it handles null IDs, ties and duplicate rows.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from monthwise.llm.decontamination import Decontaminator
from monthwise.llm.jaccard import JaccardJoin
from monthwise.llm.mixing import SOURCE_MIX
from monthwise.llm.token_files import tokenize_and_index
from monthwise.llm.toxicity import is_held_out, train_toxicity
from monthwise.session import new_run_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled data in ``sf_dir`` and drop the documents it flags."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return train_toxicity(documents, labels.filter(~is_held_out())).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return JaccardJoin(words=5, threshold=0.8).deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return Decontaminator().decontaminate(docs, benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its target weight. Copies keep their ``doc_id``.

    The length bias is kept small so that a downsampled source retains some of its longest documents.
    """
    return replace(SOURCE_MIX, length_power=0.25).apply(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token IDs to the shared directory and return each row's location and checksum."""
    return tokenize_and_index(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, passing intermediate results as Parquet in the shared directory."""
    run_dir = new_run_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{run_dir}/{name}")
    return docs
