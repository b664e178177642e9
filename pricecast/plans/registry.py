"""Stored models per input folder.

Training writes its models, fitted state, metrics, predictions, the monthly panel and the
cleaned training table under the shared storage folder, keyed by the input
folder's files, their sizes and times of change, and the feature mode. Scoring jobs load the stored
entry and train only when none exists. A job that needs a single model trains that one alone then, and stores it apart. The training job always retrains: every run has a folder
of its own, and takes the place of the one before when its end is recorded. A stopped run changes nothing.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pricecast.plans.inputs import Inputs
from pricecast.plans.training import MODELS, TrainedModels, build_training_table, load_trained, save_trained, train_models
from pricecast.sources.storage import storage_root


def registry_path(spark: SparkSession, folder: str, causal: bool) -> str:
    states = []
    for table in ("market_quotes", "fx_rates"):
        # Without their content, files are listed and not read.
        files = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/{table}.parquet").select("path", "length", "modificationTime")
        states.append(files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first())
    key = hashlib.sha1(f"{states}|causal={causal}|with panel".encode()).hexdigest()[:16]
    mode = "causal" if causal else "default"
    return f"{storage_root(spark)}/pricecast/models/{mode}-{key}"


def latest_run(spark: SparkSession, path: str) -> str | None:
    """Folder of the last training run that came to its end, if there is one."""
    try:
        last = spark.read.parquet(f"{path}/complete").agg(F.max_by("run", "ended")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return f"{path}/{last}" if last else None


def train_and_store(
    spark: SparkSession, folder: str, causal: bool = False, models: Sequence[str] = MODELS, name: str = ""
) -> tuple[TrainedModels, DataFrame]:
    """Build the training table, train ``models`` and store them, in an entry of their own if it has a ``name``."""
    path, run = registry_path(spark, folder, causal) + name, f"run-{uuid.uuid4().hex}"
    Inputs(spark, folder).panel.write.parquet(f"{path}/{run}/panel")
    build_training_table(spark.read.parquet(f"{path}/{run}/panel"), causal=causal).write.parquet(f"{path}/{run}/training_table")
    trained = train_models(spark.read.parquet(f"{path}/{run}/training_table"), models, causal=causal)
    save_trained(trained, f"{path}/{run}")
    spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("ended")).write.mode("append").parquet(f"{path}/complete")
    stored, table = load_run(spark, f"{path}/{run}", only=[])
    # The saved tables are read back, since the plans of the others would compute every prediction again.
    return TrainedModels(trained.models, trained.state, stored.metrics, stored.predictions, trained.failures, trained.selection), table


def load_run(spark: SparkSession, run: str, only: Sequence[str] | None = None) -> tuple[TrainedModels, DataFrame]:
    return load_trained(spark, run, only), spark.read.parquet(f"{run}/training_table")


def trained_for(
    spark: SparkSession, folder: str, causal: bool = False, only: Sequence[str] | None = None
) -> tuple[TrainedModels, DataFrame]:
    """The stored models and training table for ``folder``, training if needed.

    ``only`` limits which stored models are loaded.
    """
    run = latest_run(spark, registry_path(spark, folder, causal))
    return load_run(spark, run, only) if run else train_and_store(spark, folder, causal)


def trained_panel(spark: SparkSession, folder: str, causal: bool = False) -> DataFrame:
    """The monthly panel of ``folder``, as stored by the training that ``trained_for`` found or made.

    It has a row per series and month, so reading it spares a job another pass over all quotes.
    """
    run = latest_run(spark, registry_path(spark, folder, causal))
    return spark.read.parquet(f"{run}/panel") if run else Inputs(spark, folder).panel


def trained_alone(spark: SparkSession, folder: str, model: str) -> TrainedModels:
    """One model for ``folder``: from the last training of all models, else trained without the others."""
    path, name = registry_path(spark, folder, causal=False), f"-{model}"
    run = latest_run(spark, path) or latest_run(spark, path + name)
    return (load_run(spark, run, [model]) if run else train_and_store(spark, folder, models=[model], name=name))[0]
