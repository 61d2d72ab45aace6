"""Report queries that run each operator on its full input table in ``data_dir``.

The tables are Parquet files or datasets: ``documents`` (doc_id, text, source), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding). Long outputs are reported as SHA-256 digests, so that runs are easy to compare.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.llm.decontamination import find_overlap, is_contaminated
from marksdue.llm.documents import WORD_PATTERN
from marksdue.llm.identifiers import PII_PATTERNS
from marksdue.llm.main_text import extract_main_text, fit_weights
from marksdue.llm.mixing import MixPlan, Source, SourceWeights, plan_mix
from marksdue.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from marksdue.llm.personal_data import LEARNED_KIND, find_personal_data
from marksdue.llm.quality import QualityModel, score_quality, train_quality_model
from marksdue.llm.repeats import remove_repeats
from marksdue.llm.search import quantize, top_k
from marksdue.llm.sharding import write_shards
from marksdue.llm.spans import count_covered_words
from marksdue.llm.urls import UrlRule, fit_reputation, classify_urls, label_by_content
from marksdue.runtime import resolve_output_dir
from marksdue.sources.tables import table_path

# Keep Arrow batches small: texts are long, and a Python worker holds several copies of each batch.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "8m"
NUM_SHARDS = 8
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME, MIX_EPOCHS = 1.5, 2
QUERY_EVERY, NEIGHBOURS = 50, 5


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, setting a small Arrow batch size unless the session already has one."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Check whether ``doc_id`` is in the held-out test split, a third of the documents."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def build_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels of ``docs``, excluding the held-out split."""
    return train_quality_model(
        docs, read(docs.sparkSession, data_dir, "labels").filter(~held_out())
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the word count of ``docs``, with at most two epochs per source."""

    def assign_weights(sources: list[Source]) -> SourceWeights:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return plan_mix(docs, assign_weights, MIX_VOLUME, MIX_EPOCHS)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages that mark up their content."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = extract_main_text(pages, fit_weights(pages))
    return texts.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    overlap = F.col("overlap")
    return find_overlap(docs, read(spark, data_dir, "benchmark")).select(
        "doc_id",
        "overlap.n_words",
        count_covered_words(overlap["spans"]).alias("n_hit"),
        F.size(overlap["item_ids"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(overlap["item_ids"], ","), 256).alias("items_sha256"),
        is_contaminated(overlap).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words removed from each document as repeats, and a hash of the rest."""
    deduplicated = remove_repeats(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    remaining_words = F.regexp_extract_all(
        F.ifnull("text", F.lit("")), F.lit(WORD_PATTERN), 0
    )
    with_counts = deduplicated.withColumns(
        {"kept": remaining_words, "n_removed": count_covered_words(F.col("spans"))}
    )
    return with_counts.selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score, predicted label and whether it was held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, build_quality_model(docs, data_dir))
    predicted = (F.col("score") >= 0.5).cast("int")
    scored = scored.withColumns({"held_out": held_out(), "predicted": predicted})
    return scored.select("doc_id", "held_out", "score", "predicted")


def shuffled_shards(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the documents in random order to shards of equal row count, and report their rows."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return write_shards(
        docs, resolve_output_dir(spark, out, "shards"), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "bigint(octet_length(ifnull(text, ''))) + 1 AS size",
        "crc32(ifnull(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's rate of junk pages."""
    pages = read(spark, data_dir, "pages")
    reputation = fit_reputation(label_by_content(pages))
    classified = classify_urls(pages.select("page_id", "url"), reputation, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts by kind and the offsets of all its spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    rule_spans = F.filter("spans", lambda span: span["kind"] != LEARNED_KIND)
    return find_personal_data(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_PATTERNS),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster by word bigrams, and whether it is kept."""
    groups = group_near_duplicates(
        read(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix samples from each document."""
    usage = plan_standard_mix(read(spark, data_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, excluding itself."""
    embeddings = read(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_k(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


REPORTS = (
    main_texts,
    url_verdicts,
    quality_scores,
    near_duplicate_groups,
    repeated_passages,
    benchmark_overlap,
    personal_data_spans,
    source_mix,
    shuffled_shards,
    nearest_vectors,
)
