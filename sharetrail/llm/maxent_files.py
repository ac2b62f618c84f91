"""Save and load a trained language model so that later crawls are scored against the same model.

Retraining is not reproducible, since the weights depend slightly on how the corpus is partitioned. The word counts grow
with the corpus, so they are read and written through Spark. Everything else is broadcast state and is bounded in size.
"""

import io
import json
import uuid
from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from sharetrail.llm import file_sets
from sharetrail.llm.maxent import MaxentModel, TrainingConfig, Weights, WordClasses
from sharetrail.llm.word_counts import WordCounts
from sharetrail.runtime import create_small_dataframe
from sharetrail.sources.filesystem import Folder, escape_pattern

_MANIFEST_SCHEMA = (
    "counts string, tokens bigint, words bigint, anchors array<string>, training string"
)
_FREQUENT = "frequent.parquet"
_WEIGHTS = "weights.npz"


def write_maxent(model: MaxentModel, path: str) -> None:
    """Save a model. Fails if the folder already contains one; a folder left by an interrupted write can be reused."""
    counts = model.counts
    weights = model.weights
    spark = model.counts.table.sparkSession
    folder = file_sets.resolve_output_folder(spark, path)
    counts_name = f"counts-{uuid.uuid4().hex}"
    counts.table.write.parquet(f"{folder}/{counts_name}")
    with file_sets.create(folder, _FREQUENT) as stream:
        pq.write_table(counts.frequent.value, stream)
    with file_sets.create(folder, _WEIGHTS) as stream:
        np.savez(
            buffer := io.BytesIO(),
            priors=weights.priors,
            table=weights.table,
            uses=weights.uses,
        )
        stream.write(buffer.getbuffer())
    anchors = weights.classes.anchors.to_pylist()
    config_json = json.dumps(asdict(weights.training))
    manifest_row = counts_name, counts.tokens, counts.words, anchors, config_json
    file_sets.commit(
        create_small_dataframe(spark, [manifest_row], _MANIFEST_SCHEMA), folder
    )


def read_maxent(spark: SparkSession, path: str) -> MaxentModel:
    """Load a model saved by :func:`write_maxent`, possibly in another application. It produces identical scores."""
    folder = Folder(spark, path).path
    manifest_row = file_sets.manifest(spark, path).first()
    with file_sets.open_file(folder, _FREQUENT) as file:
        frequent = spark.sparkContext.broadcast(pq.read_table(file).combine_chunks())
    with file_sets.open_file(folder, _WEIGHTS) as file:
        arrays = np.load(io.BytesIO(file.read()))
    settings = json.loads(manifest_row.training)
    features = {
        name: tuple(map(tuple, settings[name]))
        for name in ("word_features", "class_features")
    }
    weights = Weights(
        TrainingConfig(**settings | features),
        WordClasses(pa.array(manifest_row.anchors, pa.string())),
        **arrays,
    )
    counts_df = spark.read.parquet(escape_pattern(f"{folder}/{manifest_row.counts}"))
    return MaxentModel(
        WordCounts(counts_df, manifest_row.tokens, manifest_row.words, frequent),
        weights,
    )
