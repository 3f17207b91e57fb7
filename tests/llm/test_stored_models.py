"""Tests that models produce the same scores after being saved and reloaded."""

import pytest
from pyspark.errors import AnalysisException

from loanloom.llm.language_model import (
    LanguageModel,
    TrainingConfig,
    score_documents,
    train_language_model,
)
from loanloom.llm.toxicity import Lexicon, score_toxicity
from tests.llm.corpus import sort_rows, documents, generate_text


@pytest.mark.parametrize("n_texts", [0, 80])
def test_language_model_save_load_round_trip(spark, tmp_path, n_texts):
    train_df = documents(spark, [generate_text(seed, 30) for seed in range(n_texts)])
    model = train_language_model(train_df, TrainingConfig(rates=(0.03,), held_words=10))
    model.save(str(tmp_path))
    test_df = documents(
        spark,
        [generate_text(1, 30), generate_text(79, 50), generate_text("new", 9), None],
        1,
    )
    loaded_model = LanguageModel.load(spark, str(tmp_path))
    expected = [
        pytest.approx(row) for row in sort_rows(score_documents(test_df, model))
    ]
    assert sort_rows(score_documents(test_df, loaded_model)) == expected
    with pytest.raises(AnalysisException):
        model.save(str(tmp_path))


def test_lexicon_json_round_trip(spark):
    # The insults are synthetic test data.
    lexicon = Lexicon(
        {"grönk*": 2.0, "vile blorp": 1.5}, ("grönk valley",), tolerated=0.2
    )
    docs_df = documents(spark, ["you grönker", "in grönk valley", "a v1le bl0rp", None])
    scores = sort_rows(score_toxicity(docs_df, Lexicon.from_json(lexicon.to_json())))
    assert scores == sort_rows(score_toxicity(docs_df, lexicon))
    assert [n_matches for _, _, n_matches, _ in scores] == [1, 0, 1, 0]
