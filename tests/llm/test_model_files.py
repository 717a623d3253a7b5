"""Test that a saved and reloaded model produces the same output as the original."""

from __future__ import annotations

from functools import partial

import pytest

from farehouse.llm.licenses import scan_licenses, train_license_model
from farehouse.llm.model_files import load_model, save_model
from farehouse.llm.quality import (
    CLEAN,
    labels_to_grades,
    score_quality,
    train_quality_model,
)
from farehouse.llm.secret_scan import find_secrets, train_secret_tagger
from farehouse.llm.tables import read_documents, read_labels


@pytest.mark.parametrize("kind", ["quality", "secrets", "licences"])
def test_saved_model_round_trips_and_cannot_be_overwritten(
    spark, tiny_dir, tmp_path, kind
):
    docs = read_documents(spark, tiny_dir)
    ratings = labels_to_grades(read_labels(spark, tiny_dir))
    train, predict = {
        "quality": (
            partial(train_quality_model, ratings=ratings),
            partial(score_quality, min_grade=CLEAN),
        ),
        "secrets": (train_secret_tagger, find_secrets),
        "licences": (train_license_model, scan_licenses),
    }[kind]
    model = train(docs)
    save_model(spark, model, str(tmp_path / "models"))
    loaded_model = load_model(spark, type(model), str(tmp_path / "models"))
    assert sorted(predict(docs, loaded_model).collect()) == sorted(
        predict(docs, model).collect()
    )
    with pytest.raises(FileExistsError):
        save_model(spark, model, str(tmp_path / "models"))
