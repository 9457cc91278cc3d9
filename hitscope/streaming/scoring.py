"""Streaming popularity scoring for unreleased recordings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hitscope.models.regressors import PopularityModel, linear, train
from hitscope.models.rows import model_rows
from hitscope.sources.versions import VersionedFolder
from hitscope.streaming.sinks import AppendTable


class CandidateScores:
    """Predicts each candidate's popularity with a linear model trained on the catalogue's ``listings``.

    The model is trained and saved on the first run. Every run uses the saved model, so scores stay comparable across
    restarts even if the catalogue has changed. While the catalogue has no training rows, no model is saved and
    candidates are not scored.
    """

    def __init__(self, spark: SparkSession, folder: str, listings: DataFrame):
        self._table = AppendTable(
            spark, folder, "candidate_id bigint, scored boolean, prediction double"
        )
        self._models = VersionedFolder(spark, f"{folder}/model")
        self._listings = listings

    def start(
        self, candidates: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query on ``candidates``."""
        return self._table.follow(
            self._model().score(candidates).drop("unseen_categories"), interval
        )

    def result(self) -> DataFrame:
        """Return one row per candidate so far. Those with an invalid feature are not ``scored`` (null prediction)."""
        return self._table.read()

    def _model(self) -> PopularityModel:
        if self._models.is_empty():
            model = train(model_rows(self._listings), linear())
            if not model.is_trained:
                return model
            with self._models.new_version() as path:
                model.save(path)
        return PopularityModel.load(self._models.latest())
