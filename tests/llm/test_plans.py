"""Test fold assignment and held-out performance of the training plans on the sample tables."""

import os
import zlib

import pandas as pd
import pytest

from manyfit.llm import plans


@pytest.fixture(scope="module")
def run(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")

    def run_and_join(plan, table_name: str, fold: int | None = None) -> pd.DataFrame:
        result = plan(spark, data_dir).toPandas()
        assert sorted(result["doc_id"]) == sorted(
            pd.read_parquet(f"{data_dir}/documents.parquet")["doc_id"]
        )
        if fold is not None:
            assert list(result["held_out"]) == [
                zlib.crc32(b"%d" % doc_id) % 5 == fold for doc_id in result["doc_id"]
            ]
        return result.merge(
            pd.read_parquet(f"{data_dir}/{table_name}.parquet"),
            on="doc_id",
            suffixes=("", "_label"),
        )

    return run_and_join


def test_language_model_outperforms_unigram_baseline(run):
    rows = run(plans.language_model_scores, "documents", fold=1).query("held_out")
    assert (rows["score"] > rows["base_score"]).mean() > 0.95


def test_quality_verdicts_match_unseen_labels(run):
    rows = run(plans.quality_verdicts, "labels").query("not base_failed")
    assert (rows["kept"] == rows["quality_label"]).mean() > 0.99


def test_detects_toxic_documents(run):
    rows = run(plans.toxicity_scores, "labels", fold=0).query("held_out")
    assert (
        rows.query("toxic == 1")["predicted"].mean() >= 0.6
        and rows.query("toxic == 0")["predicted"].mean() <= 0.05
    )


def test_identifies_languages(run):
    rows = run(plans.language_predictions, "documents", fold=0).query("held_out")
    assert (rows["lang_pred"] == rows["lang"]).mean() > 0.98
