"""Versioned storage for trained models, retaining all previous versions."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from shelfmill.sources.storage import Location

_COMMIT_MARKER = "_COMMITTED"


def save_model(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Save `model` as a new version in `model_dir`."""
    versions = _list_committed_versions(spark, model_dir)
    next_version = (
        int(versions[-1].rsplit("/", 1)[1].partition("-")[0]) + 1 if versions else 1
    )
    path = f"{model_dir}/{next_version:08d}-{uuid.uuid4().hex[:8]}"
    model.save(path)
    Location(spark, f"{path}/{_COMMIT_MARKER}").touch()


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest committed model version from `model_dir`."""
    versions = _list_committed_versions(spark, model_dir)
    if not versions:
        raise FileNotFoundError(f"No model in {model_dir}")
    return PipelineModel.load(versions[-1])


def _list_committed_versions(spark: SparkSession, model_dir: str) -> list[str]:
    return [
        marker.removesuffix(f"/{_COMMIT_MARKER}")
        for marker in Location(spark, model_dir).glob(f"*/{_COMMIT_MARKER}")
    ]
