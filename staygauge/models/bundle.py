"""Save a preprocessor with its models, and load them for scoring."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from staygauge.core import storage
from staygauge.functions.decisions import SERVING_THRESHOLD
from staygauge.models.boosted_trees import Binning
from staygauge.models.model import NODE, Model
from staygauge.models.scoring import Scorer
from staygauge.models.stored_trees import AnyModel, StoredTrees
from staygauge.operators.preprocessing import Preprocessor
from staygauge.schema import FAMILIES
from staygauge.session import run_concurrently
from staygauge.sources.catalog import load, table_path
from staygauge.sources.tables import VersionedFolder

# Default model family to serve when the bundle metadata does not specify one.
SERVED_FAMILY = "boosted"
N_EXAMPLES = 5

_SAVED_FIELDS = tuple(name for name in NODE.names if name != "gain")
# Limit records per file: branches are large, and readers load all of a file's branches at once.
_BRANCHES_PER_FILE = 64


def _model_to_table(model: AnyModel) -> pa.Table:
    model = model.trunks if isinstance(model, StoredTrees) else model
    columns = [pa.array(model.nodes[name].copy()) for name in _SAVED_FIELDS]
    nodes = pa.StructArray.from_arrays(columns, _SAVED_FIELDS)
    return pa.table(
        {
            "model": [model.family],
            "bias": [float(model.bias)],
            "weights": pa.array([model.weights], pa.list_(pa.float64())),
            "nodes": pa.ListArray.from_arrays([0, len(nodes)], nodes),
        }
    )


def _read_models(models_df: DataFrame) -> dict[str, Model]:
    arrow_table = models_df.filter(models_df["model"].isin(*FAMILIES)).toArrow()
    models = []
    for family, bias, weights, saved_nodes in zip(*arrow_table.columns):
        nodes = np.zeros(len(saved_nodes), NODE)
        for name in _SAVED_FIELDS:
            nodes[name] = saved_nodes.values.field(name)
        models.append(
            Model(family.as_py(), bias.as_py(), np.array(weights.values), nodes)
        )
    return {model.family: model for model in models}


@dataclass(frozen=True)
class Bundle:
    """A preprocessor, at most one model per family using its features, and the family to serve."""

    preprocessor: Preprocessor
    models: Mapping[str, AnyModel]
    served: str = SERVED_FAMILY

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Bundle":
        """Load the latest bundle version in ``folder``, falling back to unversioned tables."""
        path, metadata = VersionedFolder(spark, folder).current() or (folder, {})
        for name in ("saved_features", "saved_models"):
            if not storage.exists(spark, table_path(path, name)):
                raise FileNotFoundError(f"No {name} table in {folder}")
        preprocessor, models = run_concurrently(
            spark,
            [
                lambda: Preprocessor.saved(spark, path),
                lambda: _read_models(load(spark, path, "saved_models")),
            ],
        )
        if not preprocessor.slots:
            raise ValueError(f"The preprocessor in {folder} has no inputs")
        for family, cuts in metadata.get("bin_cuts", {}).items():
            binning = Binning([np.array(slot_cuts, float) for slot_cuts in cuts])
            branches = spark.read.parquet(table_path(path, f"{family}_branches"))
            models[family] = StoredTrees(models[family], binning, branches)
        return cls(preprocessor, models, metadata.get("served", SERVED_FAMILY))

    def model_table(self, spark: SparkSession) -> DataFrame:
        """Return the models in their storage schema. ``StoredTrees`` include only their trunks."""
        return spark.createDataFrame(
            pa.concat_tables(map(_model_to_table, self.models.values()))
        )

    def save(
        self, spark: SparkSession, folder: str, examples: DataFrame | None = None
    ) -> None:
        """Publish the bundle and its input schema as a new version of ``folder``.

        ``examples`` holds encoded customers; the first ``N_EXAMPLES`` are saved as sample inputs.
        """
        input_schema = {
            slot.source_column: "string" if slot.category else "double"
            for slot in self.preprocessor.slots
        }
        tables = {
            "saved_features": self.preprocessor.to_table(spark),
            "saved_models": self.model_table(spark),
        }
        if examples is not None:
            sample = examples.orderBy("rownumber").limit(N_EXAMPLES)
            tables["example_inputs"] = sample.select(
                "rownumber", *self.preprocessor.named_inputs()
            )
        metadata = {"served": self.served, "input_schema": input_schema}
        stored_trees = [
            model for model in self.models.values() if isinstance(model, StoredTrees)
        ]
        if stored_trees:
            metadata["bin_cuts"] = {
                m.family: list(map(list, m.binning.cuts)) for m in stored_trees
            }
        with VersionedFolder(spark, folder).publish(**metadata) as path:
            for name, df in tables.items():
                df.write.parquet(table_path(path, name))
            for model in stored_trees:
                writer = model.branches.write.option(
                    "maxRecordsPerFile", _BRANCHES_PER_FILE
                )
                writer.parquet(table_path(path, f"{model.family}_branches"))

    def model(self, family: str | None = None) -> AnyModel:
        """Return the model for ``family`` (default: the served one), or raise ``LookupError``."""
        family = family or self.served
        if family not in self.models:
            raise LookupError(f"The bundle has no {family} model")
        return self.models[family]

    def scorer(self, threshold: float = SERVING_THRESHOLD) -> Scorer:
        """Create a scorer for the served model."""
        return Scorer(self.preprocessor, self.model(), threshold)
