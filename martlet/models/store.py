"""Persistence for fitted models, so that they can be used for scoring without retraining.

A model consists of a few numeric parameters and the SQL expressions for its features. It is stored as readable
JSON and scored as a plain Spark expression, so it does not depend on the version that trained it.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

from martlet.sources.commits import CommitLog
from martlet.sources.files import HadoopFileSystem

Model = TypeVar("Model")

_MODEL_FILE = "model.json"


class ModelStore(Generic[Model]):
    """Versioned storage for one model under ``path``. ``kind`` is the model's dataclass."""

    def __init__(self, spark: SparkSession, path: str, kind: type[Model]):
        self._log = CommitLog(spark, path)
        self._files = HadoopFileSystem(spark, path)
        self._kind = kind

    def save(self, model: Model) -> None:
        """Save ``model`` as the latest version."""
        model_json = json.dumps(asdict(model), indent=2, ensure_ascii=False)
        self._log.add(
            lambda folder: self._files.create(f"{folder}/{_MODEL_FILE}", model_json)
        )

    def load(self) -> Model:
        """Load the latest version of the model."""
        if not (latest_commit := self._log.newest()):
            raise FileNotFoundError(f"{self._log.path} holds no fitted model")
        return self._kind(
            **json.loads(self._files.read(f"{latest_commit.folder}/{_MODEL_FILE}"))
        )

    def current(self, fit: Callable[[], Model], retrain: bool) -> Model:
        """Return the latest model, first calling ``fit`` and saving its result if ``retrain`` is set."""
        if retrain:
            self.save(fit())
        return self.load()
