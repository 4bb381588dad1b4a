"""Size-limited sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return the documents for at most ``limit`` labelled ids, with ``labels[label_col]`` as ``label``.

    Labels other than 0 and 1, null ids, and ids with conflicting labels are excluded. The ids with
    the smallest hashes are selected, so the sample is deterministic. It is also small enough to
    broadcast, which avoids shuffling the document text.
    """
    sampled_labels = (
        labels.select(
            col("doc_id").cast("long"), col(label_col).cast("int").alias("given")
        )
        .filter(col("doc_id").isNotNull() & col("given").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("given").alias("label"), F.max("given").alias("highest"))
        .filter(col("label") == col("highest"))
        .select("doc_id", "label")
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    return docs.drop("label").join(broadcast(sampled_labels), "doc_id")
