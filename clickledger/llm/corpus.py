"""Read the training data tables in a corpus folder, each stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Corpus:
    """Corpus table reader. Uses only Spark I/O, so the folder can be on any supported storage."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents table: `doc_id`, `text`, `lang` and `source`."""
        return self._read("documents")

    def labels(self) -> DataFrame:
        """Read the labels table: `doc_id` and `quality` (0 or 1) for a subset of documents."""
        return self._read("labels")

    def embeddings(self) -> DataFrame:
        """Read the embeddings table: `vec_id`, `embedding` and `label`."""
        return self._read("embeddings")

    def conversations(self) -> DataFrame:
        """Read the conversations table: `conv_id`, `turn`, `role` and `text`."""
        return self._read("conversations")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
