"""Streaming text scoring with a saved classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crosstown.operators.classifiers import score_texts
from crosstown.sources.models import load_model
from crosstown.streaming.job import start_stream


class TextScoring:
    """Appends `probability` and `prediction` exactly once for each incoming row with a non-null `text`."""

    def __init__(self, spark: SparkSession, path: str, model_path: str):
        self._spark = spark
        self._path = path
        self._model = load_model(spark, model_path)

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query; see `start_stream`."""
        scores_df = score_texts(self._model, stream.filter("text IS NOT NULL")).drop(
            "text"
        )
        return start_stream(
            scores_df.writeStream.format("parquet").option(
                "path", f"{self._path}/scores"
            ),
            self._path,
            trigger_interval,
        )

    def scores(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._path}/scores")
