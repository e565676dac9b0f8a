"""DuckDB SQL implementations of the model registry and evaluation jobs."""

from millwatch.columns import TARGETS
from millwatch.plans.common_sql import (
    GOLD_CELLS,
    MODELS,
    SERIES,
    SPLIT_ROWS,
    each,
    error_metrics,
    unpivot_sql,
    aliased_select_list,
    query,
    scoring_ctes,
)

LATEST_RUN_PER_TARGET = query(MODELS, "SELECT * FROM latest")

MODEL_STATUS = query(
    MODELS,
    f"""SELECT p.target_name, alias_name, run_id, set_at, coalesce(n_trees, 0) AS n_trees, len(features) AS n_features,
               n_trees IS NOT NULL AS available
        FROM (SELECT target_name, alias_name FROM model_aliases
              UNION SELECT unnest([{each("'#'", TARGETS)}]), 'production') p
        LEFT JOIN current_aliases USING (target_name, alias_name)
        LEFT JOIN tree_counts USING (run_id) LEFT JOIN model_runs USING (run_id)""",
)

FRESH_VS_ALL_RUNS = query(
    "runs AS (SELECT * REPLACE (CASE WHEN isfinite(test_rmse) THEN test_rmse END AS test_rmse) FROM model_runs)",
    """SELECT f.run_id, f.target_name, f.test_rmse AS fresh_rmse, b.run_id AS baseline_run_id,
              b.test_rmse AS all_rows_rmse,
              100 * (1 - f.test_rmse / nullif(b.test_rmse, 0)) AS improvement_pct
       FROM runs f LEFT JOIN runs b
            ON b.experiment = 'baseline' AND b.target_name = f.target_name AND b.started_at <= f.started_at
       WHERE f.experiment = 'baseline_fresh'
       QUALIFY row_number() OVER (PARTITION BY f.run_id ORDER BY b.started_at DESC, b.run_id DESC) = 1""",
)

FEATURE_IMPORTANCE = query(
    MODELS,
    """SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY n_splits DESC, feature) AS place, target_name,
              feature, n_splits, n_splits / sum(n_splits) OVER (PARTITION BY run_id) AS split_share
       FROM (SELECT run_id, feature, count(*) AS n_splits FROM nodes WHERE feature IS NOT NULL GROUP BY ALL)
       LEFT JOIN model_runs USING (run_id) QUALIFY place <= 20""",
)

_USABLE_ROWS_CTES = f"""{SERIES},{SPLIT_ROWS},{MODELS},{GOLD_CELLS},
usable AS MATERIALIZED (
    SELECT reading_id, split, target_name, value AS actual
    FROM ({unpivot_sql("split_rows", "reading_id, split, is_complete, has_targets", TARGETS, "target_name")})
    WHERE is_complete AND has_targets)"""
_NAIVE_METRICS = error_metrics("actual", "train_mean")

ALIASED_MODEL_EVALUATION = query(
    _USABLE_ROWS_CTES,
    scoring_ctes(
        "SELECT reading_id, run_id FROM usable JOIN aliased USING (target_name) WHERE split <> 'train'"
    ),
    "means AS (SELECT target_name, avg(actual) AS train_mean FROM usable WHERE split = 'train' GROUP BY ALL)",
    f"""SELECT target_name, alias_name, split, run_id, count(*) AS n_rows, {aliased_select_list(error_metrics())},
               {_NAIVE_METRICS["rmse"]} AS naive_rmse, {_NAIVE_METRICS["mae"]} AS naive_mae,
               100 * (1 - rmse / nullif(naive_rmse, 0)) AS rmse_improvement_pct
        FROM usable JOIN aliased USING (target_name) JOIN scores USING (reading_id, run_id)
        LEFT JOIN means USING (target_name) GROUP BY target_name, alias_name, split, run_id""",
)

EARLY_STOPPING_CURVE = query(
    _USABLE_ROWS_CTES,
    scoring_ctes(
        "SELECT reading_id, run_id FROM usable JOIN production USING (target_name) WHERE split = 'val'"
    ),
    """
    partial AS (
        SELECT reading_id, run_id, row_number() OVER w AS n_trees, sum(leaf_value) OVER w AS predicted
        FROM leaves JOIN model_trees USING (run_id, tree_id)
        WINDOW w AS (PARTITION BY reading_id, run_id ORDER BY tree_no, tree_id)),
    curve AS MATERIALIZED (
        SELECT target_name, n_trees, round(sqrt(avg(pow(actual - predicted, 2))), 9) AS val_rmse
        FROM usable JOIN production USING (target_name) JOIN partial USING (reading_id, run_id) GROUP BY ALL),
    with_best AS MATERIALIZED (
        SELECT c.*, arg_min(e.n_trees, (e.val_rmse, e.n_trees)) AS best
        FROM curve c JOIN curve e ON e.target_name = c.target_name AND e.n_trees <= c.n_trees GROUP BY ALL),
    stops AS (
        SELECT target_name, coalesce(min(n_trees) FILTER (n_trees - best = 30), max(n_trees)) AS stop
        FROM with_best GROUP BY ALL)""",
    """SELECT target_name, n_trees, val_rmse, n_trees <= stop AS reached,
              n_trees = max(best) FILTER (n_trees = stop) OVER (PARTITION BY target_name) AS is_best
       FROM with_best JOIN stops USING (target_name)""",
)
