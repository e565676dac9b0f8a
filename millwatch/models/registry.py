"""The model registry: three small tables holding runs, their trees and the aliases that point to them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession

from millwatch.columns import TARGETS
from millwatch.functions.scalars import is_in, named_columns, text, string_array_literal
from millwatch.models.trees import TreeModel
from millwatch.session import create_small_df
from millwatch.sources.tables import MODEL_ALIASES, MODEL_RUNS, MODEL_TREES

PRODUCTION = "production"
STAGING = "staging"
FALLBACK = "fallback"

ALL_ROWS_EXPERIMENT = "baseline"
FRESH_EXPERIMENT = "baseline_fresh"
_PREFERRED_EXPERIMENTS = (FRESH_EXPERIMENT, ALL_ROWS_EXPERIMENT)

# Models are serialised to every task, so cap the number of trees loaded at once.
MAX_LOADED_TREES = 20_000


def _newest(*columns: str, by: str) -> list[Column]:
    return named_columns(**{name: f"max_by({name}, struct({by}))" for name in columns})


@dataclass(frozen=True)
class ModelRegistry:
    """A view of the registry tables. A run counts as a model if it has at least one tree."""

    runs: DataFrame
    trees: DataFrame
    aliases: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> ModelRegistry:
        """Read the registry tables from the input data directory."""
        return cls(
            *(
                source.read(spark, data_dir)
                for source in (MODEL_RUNS, MODEL_TREES, MODEL_ALIASES)
            )
        )

    def tree_counts(self) -> DataFrame:
        """Count the trees in each model."""
        return self.trees.groupBy("run_id").agg(*named_columns(n_trees="count(*)"))

    def current_aliases(self) -> DataFrame:
        """Return the latest change for each target and alias. ``run_id`` is null if the alias was removed."""
        grouped_changes = self.aliases.groupBy("target_name", "alias_name")
        return grouped_changes.agg(*_newest("run_id", "set_at", by="set_at, change_id"))

    def latest_runs(
        self, experiments: Sequence[str] = _PREFERRED_EXPERIMENTS
    ) -> DataFrame:
        """Return each target's latest run with trees, from the first of ``experiments`` that has one."""
        priority = (
            f"array_position({string_array_literal(reversed(experiments))}, experiment)"
        )
        models_df = self.runs.filter(
            f"target_name IS NOT NULL AND {priority} > 0"
        ).join(self.tree_counts(), "run_id")
        aggregates = _newest(
            "run_id",
            "experiment",
            "started_at",
            "n_trees",
            by=f"{priority}, started_at, run_id",
        )
        return models_df.groupBy("target_name").agg(*aggregates)

    def latest_logged(self, experiment: str) -> DataFrame:
        """Return each target's latest run in an experiment, with or without trees, and its logged test RMSE."""
        runs_df = self.runs.filter(
            f"experiment = {text(experiment)} AND target_name IS NOT NULL"
        )
        return runs_df.groupBy("target_name").agg(
            *_newest("run_id", "test_rmse", by="started_at, run_id")
        )

    def status(self) -> DataFrame:
        """Report what every alias resolves to, always including each standard target's production alias."""
        required_aliases = [(target, PRODUCTION) for target in TARGETS]
        required_df = create_small_df(
            self.runs.sparkSession,
            required_aliases,
            "target_name string, alias_name string",
        )
        return (
            self.current_aliases()
            .join(required_df, required_df.columns, "full")
            .join(self.tree_counts(), "run_id", "left")
            .join(self.runs.select("run_id", "features"), "run_id", "left")
            .select(
                *required_df.columns,
                "run_id",
                "set_at",
                *named_columns(
                    n_trees="nvl(n_trees, 0)",
                    n_features="array_size(features)",
                    available="n_trees IS NOT NULL",
                ),
            )
        )

    def signatures(self, alias: str = PRODUCTION) -> dict[str, list[str]]:
        """Return the logged features of each target's model under an alias, or an empty list if none were logged."""
        models_df = self._under(alias).join(self.trees, "run_id", "left_semi")
        signatures_df = models_df.join(
            self.runs.select("run_id", "features"), "run_id", "left"
        )
        return {row.target_name: row.features or [] for row in signatures_df.collect()}

    def models(self, alias: str = PRODUCTION) -> dict[str, TreeModel]:
        """Load the models under an alias, keyed by target."""
        return {
            target: model
            for (target,), model in self.load(self._under(alias), "target_name").items()
        }

    def model(self, target: str, alias: str = PRODUCTION) -> TreeModel:
        """Load a target's model by alias, falling back to its latest model."""
        model = self.models(alias).get(target) or self.latest_models().get(target)
        if model is None:
            raise LookupError(
                f"No model for target {target!r}: alias {alias!r} names none, and no run has trees."
            )
        return model

    def aliased_models(
        self, targets: Sequence[str] = TARGETS, aliases: Sequence[str] | None = None
    ) -> dict[tuple[str, str], TreeModel]:
        """Load the models for the given targets and aliases (all aliases by default), keyed by (target, alias)."""
        selected_df = self.current_aliases().filter(is_in("target_name", targets))
        selected_df = (
            selected_df.filter(is_in("alias_name", aliases)) if aliases else selected_df
        )
        return self.load(selected_df, "target_name", "alias_name")

    def latest_models(
        self, experiments: Sequence[str] = _PREFERRED_EXPERIMENTS
    ) -> dict[str, TreeModel]:
        """Load the models selected by :meth:`latest_runs`."""
        return {
            target: model
            for (target,), model in self.load(
                self.latest_runs(experiments), "target_name"
            ).items()
        }

    def load(self, selected_df: DataFrame, *keys: str) -> dict[tuple, TreeModel]:
        """Load the model for each ``run_id`` in ``selected_df``, keyed by the values of the ``keys`` columns."""
        trees_df = selected_df.join(self.trees, "run_id").orderBy(
            *keys, "tree_no", "tree_id"
        )
        rows = (
            trees_df.limit(MAX_LOADED_TREES + 1)
            .select(*keys, "run_id", "nodes")
            .collect()
        )
        if len(rows) > MAX_LOADED_TREES:
            raise ValueError(
                f"The chosen models have more than {MAX_LOADED_TREES} trees together."
            )
        models = {}
        for (*key, run_id), tree_rows in groupby(rows, lambda row: row[:-1]):
            models[tuple(key)] = TreeModel.from_nodes(
                (row.nodes for row in tree_rows), run_id
            )
        return models

    def _under(self, alias: str) -> DataFrame:
        return self.current_aliases().filter(f"alias_name = {text(alias)}")


def filter_models_by_target(
    models: Mapping[str, TreeModel], targets: Sequence[str] = TARGETS
) -> dict[str, TreeModel]:
    """Return the models for ``targets``, which defaults to the targets measured in the readings."""
    return {target: models[target] for target in targets if target in models}
