"""Score incoming messages with a churn model trained on the stored customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnline.functions.flags import reported_churn
from churnline.ml.features import ATTRIBUTES
from churnline.ml.logistic import LogisticModel
from churnline.ml.risk import load_customer_attributes, learn_churn
from churnline.model.load import Load
from churnline.model.record import CUSTOMER_KEY
from churnline.operators.normalize import get_accepted_records, cast_to_stored_types
from churnline.sources.topics import Topic, open_stored_topic
from churnline.storage import TableStore, open_store
from churnline.storage.folders import IncrementalDataset, StoragePath
from churnline.streaming.runner import (
    TRIGGER_IMMEDIATE,
    TRIGGER_AVAILABLE_NOW,
    start_foreach_batch,
)
from churnline.workspace import new_run_folder

_PASSTHROUGH_COLUMNS = ("message_id", CUSTOMER_KEY, "reported_churn")


def prepare_model_inputs(messages: DataFrame) -> DataFrame:
    """Return the accepted messages, cast to the same types as the stored training data."""
    churn_flag = reported_churn(F.col("churn"))
    records = get_accepted_records(messages).withColumn("reported_churn", churn_flag)
    return cast_to_stored_types(records.selectExpr(*_PASSTHROUGH_COLUMNS, *ATTRIBUTES))


def score(inputs: DataFrame, model: LogisticModel) -> DataFrame:
    """Predict the churn `risk` for each row returned by `prepare_model_inputs`."""
    return inputs.select(*_PASSTHROUGH_COLUMNS, model.probability().alias("risk"))


def start_scoring(
    topic: Topic,
    store: TableStore,
    output: str,
    checkpoint: str,
    interval: str = TRIGGER_IMMEDIATE,
) -> StreamingQuery:
    """Append each batch's scores. The model is trained on the first run and saved in `output`."""
    model = _load_or_train_model(store, StoragePath(store.spark, output) / "model")
    scores = _open_scores_dataset(store.spark, output)
    scores.location.create_folder()

    def append_scores(inputs: DataFrame, load: Load) -> None:
        scores.append(score(inputs, model), load)

    return start_foreach_batch(
        prepare_model_inputs(topic.read_stream()), append_scores, checkpoint, interval
    )


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the scores written by `start_scoring`."""
    return _open_scores_dataset(spark, output).read()


def _open_scores_dataset(spark: SparkSession, output: str) -> IncrementalDataset:
    schema = (
        "message_id bigint, customer_id bigint, reported_churn boolean, risk double"
    )
    return IncrementalDataset(StoragePath(spark, output) / "scores", schema)


def _load_or_train_model(store: TableStore, location: StoragePath) -> LogisticModel:
    model_dataset = IncrementalDataset(location, "value string", "text")
    load = Load(id="start")
    if model_dataset.has(load):
        return LogisticModel.from_json(model_dataset.read().first().value)
    model = learn_churn(load_customer_attributes(store))
    model_dataset.append(
        store.spark.range(1, numPartitions=1).select(F.lit(model.to_json())), load
    )
    return model


def stream_churn_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Return the churn risk of every accepted message in a data folder's topic."""
    run_dir = new_run_folder(spark, "scoring")
    topic = open_stored_topic(spark, folder)
    store = open_store(spark, folder)
    start_scoring(
        topic, store, run_dir, f"{run_dir}/checkpoint", TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    return read_scores(spark, run_dir)
