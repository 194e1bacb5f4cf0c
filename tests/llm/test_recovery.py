"""Test that fitted models can be saved and reloaded, and that task retries do not change results."""

import pytest
from pyspark import TaskContext

from tests.tables import rows_of
from tillroll.llm.corpus import read_corpus
from tillroll.llm.language import LanguageProfiles, document_languages
from tillroll.llm.language_model import AttentionModel, language_model_scores
from tillroll.llm.mixing import source_mix
from tillroll.llm.quality import QualityClassifier, document_quality
from tillroll.llm.storage import load_model, save_model
from tillroll.llm.subwords import Subwords
from tillroll.llm.toxicity import ToxicityScorer
from tillroll.session import materialize


@pytest.mark.parametrize(
    "query", [document_languages, document_quality, language_model_scores, source_mix]
)
def test_task_retries_do_not_double_count(spark, small_tables, monkeypatch, query):
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def run_then_fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of a task")

        return original_map_in_arrow(df, run_then_fail_first_attempt, schema)

    expected = rows_of(query(spark, small_tables))
    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    assert rows_of(query(spark, small_tables)) == expected


def test_streaming_scores_from_reloaded_models_match_batch_scores(
    spark, small_tables, tmp_path
):
    docs = materialize(read_corpus(spark, small_tables), f"{tmp_path}/documents")
    labels = read_corpus(spark, small_tables, "labels")
    subwords = Subwords.load()
    fitted_models = [
        LanguageProfiles.fit(docs),
        QualityClassifier.fit(docs, labels),
        ToxicityScorer.fit(docs, labels),
        AttentionModel.fit(
            materialize(docs.select(subwords.encode().alias("pieces"))), subwords
        ),
    ]

    def score_documents(df, profiles, classifier, scorer, model):
        scores = [
            profiles.predict(),
            classifier.score(),
            scorer.examine()["score"],
            model.score(subwords.encode()),
        ]
        return df.select("doc_id", *scores).toDF(
            "doc_id", "language", "quality", "toxicity", "likelihood"
        )

    for i, model in enumerate(fitted_models):
        save_model(spark, model, f"{tmp_path}/{i}")
    loaded_models = [
        load_model(spark, type(model), f"{tmp_path}/{i}")
        for i, model in enumerate(fitted_models)
    ]
    stream_df = score_documents(
        spark.readStream.schema(docs.schema).parquet(f"{tmp_path}/documents"),
        *loaded_models,
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    ).trigger(availableNow=True)
    writer.start(f"{tmp_path}/scores").awaitTermination()
    assert rows_of(spark.read.parquet(f"{tmp_path}/scores")) == rows_of(
        score_documents(docs, *fitted_models)
    )
    with pytest.raises(TypeError, match="holds a LanguageProfiles"):
        load_model(spark, QualityClassifier, f"{tmp_path}/0")
