"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve the input columns, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfit.llm.frames import scratch_tables
from manyfit.llm.jaccard_join import drop_near_duplicates
from manyfit.llm.line_dedup import drop_duplicate_chunks
from manyfit.llm.mixing import sample_mix
from manyfit.llm.plans import MIX, with_token_digests
from manyfit.llm.quality import drop_low_quality
from manyfit.sources.tables import table_path
from manyfit.storage import new_temp_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate blocks of lines, drop documents left empty as a result, and update `n_chars`."""
    cleaned = drop_duplicate_chunks(docs)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Rows with no words or no id are always kept."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target. Repeated documents keep their id."""
    return sample_mix(docs, **MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for null text), with digests of the ids and of the decoded text."""
    return with_token_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("source_mix", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, staging intermediate results as Parquet in the shared directory.

    Only the mix output is retained, because the returned DataFrame reads from it.
    """
    *cleaning_stages, (_, mix_stage), (_, tokenize_stage) = STAGES
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    mix_path = new_temp_path(spark, "corpus-mix")
    with scratch_tables(spark, "corpus-pipeline") as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        mix_stage(spark, docs, sf_dir).write.parquet(mix_path)
    return tokenize_stage(spark, spark.read.parquet(mix_path), sf_dir)
