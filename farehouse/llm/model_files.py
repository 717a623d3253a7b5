"""Persistence for the quality, licence and secret models, so a trained model can be reused on later crawls.

A model is a dataclass of arrays and plain lists. It is stored as a compressed NumPy archive without pickles, so loading
it executes no code. A folder can hold one model of each class.
"""

from __future__ import annotations

import io
import json
from dataclasses import asdict
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from farehouse.sources.files import Folder

Model = TypeVar("Model")


def _file_name(model_class: type) -> str:
    return f"{model_class.__name__}.npz"


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a model to the folder ``path``. Raise ``FileExistsError`` if it already holds one of the same class."""
    folder = Folder(spark, path)
    name = _file_name(type(model))
    buffer = io.BytesIO()
    if name in folder.names():
        raise FileExistsError(f"{path}/{name} exists already.")
    fields = asdict(model)
    json_fields = {
        field: json.dumps(value)
        for field, value in fields.items()
        if not isinstance(value, np.ndarray)
    }
    np.savez_compressed(buffer, **{**fields, **json_fields})
    folder.write(name, buffer.getvalue())


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load the ``model_class`` instance that :func:`save_model` wrote to ``path``."""
    with np.load(
        io.BytesIO(Folder(spark, path).read(_file_name(model_class))),
        allow_pickle=False,
    ) as archive:
        fields = dict(archive)
    json_fields = {
        field: json.loads(value.item())
        for field, value in fields.items()
        if value.dtype.kind == "U"
    }
    return model_class(**{**fields, **json_fields})
