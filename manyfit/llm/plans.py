"""Run the corpus operators with production settings on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfit.llm.bpe import Vocabulary, round_trip
from manyfit.llm.embedding_dedup import find_near_duplicate_vectors
from manyfit.llm.jaccard_join import find_similar_documents
from manyfit.llm.language_id import LanguageIdentifier
from manyfit.llm.language_model import LanguageModel
from manyfit.llm.line_dedup import deduplicate_chunks
from manyfit.llm.mixing import mix_sources
from manyfit.llm.quality import score_quality
from manyfit.llm.toxicity import ToxicityModel
from manyfit.llm.url_filter import UrlRule, filter_urls, create_rules_df
from manyfit.operators.partitioning import spread
from manyfit.sources.tables import table_path

VOCABULARY_FILE = "byte_bpe_50k.json"

# Weights 5, 2, 1 cycle over the sources in code point order. The total budget is 1.5 times the corpus size.
MIX = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2}

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with the same label and a cosine similarity of 0.93 or more, keeping the first of each group."""
    return find_near_duplicate_vectors(
        _read_table(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return find_similar_documents(
        _read_documents(spark, data_dir), threshold=0.8, shingle_words=5
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return with_token_digests(_read_documents(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model, excluding the 20% `held_out` fold from training."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(1))
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    scores = model.score(docs, keep=["doc_id", "held_out"])
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document metrics, apply the quality rules, and flag documents to keep by their posterior quality."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = score_quality(_read_documents(spark, data_dir))
    return scored.select(
        "doc_id", *metric_columns, "base_failed", "kept", "quality", "objections"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deobfuscate and score every document for toxicity, excluding the 20% `held_out` fold's labels from training."""
    docs = _read_documents(spark, data_dir)
    model = ToxicityModel.fit(
        docs, _read_table(spark, data_dir, "labels").filter(~_in_fold(0))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", _in_fold(0).alias("held_out"), "score", predicted, "n_cues"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 20% `held_out` fold from training."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(0))
    return LanguageIdentifier.fit(docs.filter("NOT held_out")).predict(
        docs, keep=["doc_id", "held_out"]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return mix_sources(_read_table(spark, data_dir, "documents"), **MIX)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the rule matching its URL, falling back to the rules matching its aliases."""
    return filter_urls(
        _read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after deduplicating blocks of lines across the corpus."""
    return deduplicate_chunks(_read_table(spark, data_dir, "documents"))


def with_token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, SHA-256 digests of the token ids and decoded text, and `token_ids`.

    The vocabulary is read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    vocabulary = Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return round_trip(docs, vocabulary).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS long) AS n_tokens",
        "sha2(concat_ws(',', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(_read_table(spark, data_dir, "documents"), "doc_id")


def _in_fold(fold: int) -> Column:
    """Return whether a row is in the given fold of a five-fold split. Rows with a null id are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)
