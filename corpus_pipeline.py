"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage consumes the previous stage's output. Every result is written to Parquet and read back
to truncate the lineage, so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from marksdue.llm.decontamination import drop_contaminated
from marksdue.llm.near_duplicates import drop_near_duplicates
from marksdue.llm.quality import drop_low_quality
from marksdue.llm.queries import (
    NUM_SHARDS,
    build_quality_model,
    read,
    plan_standard_mix,
)
from marksdue.llm.sharding import shuffle_into_shards
from marksdue.runtime import resolve_output_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier, or all of them if there are no labels."""
    return drop_low_quality(docs, build_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster that shares 80% of its five-word shingles.

    Documents with no words are always kept. Rows with a null id are dropped, and rows with the
    same id are collapsed into one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that have no words, or under 5% of their words from the benchmark."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document zero, one or two times.

    A null source is treated as a separate source. Documents with no words are dropped.
    """
    return plan_standard_mix(docs).whole_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows, including duplicates, and assign each a ``shard`` and ``slot``."""
    return shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes to a new subdirectory of ``out``, which defaults to a directory under the
    shared checkpoint directory.
    """
    output_dir = resolve_output_dir(spark, out, "corpus")
    docs = read(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = f"{output_dir}/{stage_number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
