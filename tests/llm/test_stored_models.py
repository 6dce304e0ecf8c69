import numpy as np
import pytest
from knotwork.llm.boosting import BoostedTrees, BoostingConfig
from knotwork.llm.stored_models import load_or_train_model


@pytest.mark.parametrize("examples", [0, 500])
def test_reloaded_model_gives_same_predictions_without_retraining(
    spark, folder, examples
):
    features = np.random.default_rng(1).normal(size=(4, 500)).astype(np.float32)
    model = BoostedTrees.fit(
        features[:, :examples], features[0, :examples] > 0.2, BoostingConfig(trees=5)
    )
    load_or_train_model(spark, f"{folder}/", BoostedTrees, lambda: model)
    reloaded = load_or_train_model(
        spark, folder, BoostedTrees, lambda: pytest.fail("The model was trained again.")
    )
    assert np.array_equal(reloaded.logits(features), model.logits(features))
