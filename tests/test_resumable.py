from pyspark.sql import functions as F

from manyfit.learning import models
from manyfit.learning.problems import FittedPreparation
from manyfit.learning.results import select_test_scores
from manyfit.learning.resumable import ResumableRun
from manyfit.learning.tuning import Study
from manyfit.sources.datasets import Datasets


def test_resumed_run_matches_uninterrupted_run(spark, learnable_dir, tmp_path):
    datasets = Datasets.read(spark, learnable_dir)
    preparation = FittedPreparation(fill="mean")
    spec = models.boosted_trees_spec(42, trees=3, depth=2, row_share=0.7)
    expected_df = select_test_scores(
        Study.prepare(datasets, preparation, [spec], 42).scores()
    )

    ResumableRun(spark, str(tmp_path)).attempt(
        datasets, preparation, spec, 42, stop_after_saves=1
    )
    saved_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("predictions/part-*")
    }
    # Simulate an interrupted save: rows are written, but the datasets are not recorded as finished.
    uncommitted_df = expected_df.withColumns(
        {"y_predict_proba": F.lit(0.5), "save_id": F.lit("cut short")}
    )
    uncommitted_df.write.mode("append").parquet(f"{tmp_path}/predictions")

    resumed_run = ResumableRun(spark, str(tmp_path))
    resumed_run.attempt(datasets, preparation, spec, 42)
    assert sorted(resumed_run.predictions().drop("attempt").collect()) == sorted(
        expected_df.collect()
    )
    assert sorted(row.attempt for row in resumed_run.finished().collect()) == [
        1,
        1,
        1,
        2,
        2,
    ]
    assert saved_mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in saved_mtimes.items()
    )
