"""Model jobs: SQL-stated ones against DuckDB, fitted ones against brute-force numpy answers."""

from __future__ import annotations

import numpy as np
import pytest

from cinelytics.jobs import models
from compare import assert_matches_sql
from conftest import duck

SQL_CASES = [
    ("standardize_columns", models.standardize_columns, models.STANDARDIZE_COLUMNS_SQL, False),
    ("select_k_best", models.select_k_best, models.SELECT_K_BEST_SQL, True),
    ("fusion_weights", models.fusion_weights, models.FUSION_WEIGHTS_SQL, False),
    ("regression_metrics", models.regression_metrics, models.REGRESSION_METRICS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_model_job_matches_reference_sql(spark, data_dir, name, job, sql, ordered):
    assert_matches_sql(job(spark, data_dir), duck(data_dir), sql, ordered=ordered)


def test_least_squares_matches_numpy(spark, data_dir):
    feats = models.LINEAR_FEATURES
    rows = duck(data_dir).execute(
        f"SELECT {', '.join(f + '::DOUBLE' for f in feats)}, revenue::DOUBLE FROM (SELECT DISTINCT * FROM movies) "
        "WHERE budget > 0 AND runtime IS NOT NULL AND " + " AND ".join(f"{f} IS NOT NULL" for f in feats + ["revenue"])
    ).fetchnumpy()
    x = np.column_stack([rows[k] for k in list(rows)[:-1]])
    y = rows[list(rows)[-1]]
    if len(y) <= len(feats) + 1:
        pytest.skip("too few complete rows for a least-squares fit")
    design = np.column_stack([np.ones(len(y)), x])
    expected, *_ = np.linalg.lstsq(design, y, rcond=None)
    got = {r["term"]: r["coefficient"] for r in models.ridge_fit(spark, data_dir).filter("model = 'linear'").collect()}
    fitted = np.array([got["intercept"]] + [got[f] for f in feats])
    pred_expected, pred_got = design @ expected, design @ fitted
    scale = max(1.0, float(np.abs(y).max()))
    assert np.allclose(pred_got, pred_expected, atol=1e-4 * scale)
