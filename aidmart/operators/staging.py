"""Intermediate tables written to the shared work folder and read back.

A staged table cuts the lineage of a multi-step job: a lost executor costs only the
step that is running, and every later step plans its joins on a plain scan, which
adaptive execution can split when a key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidmart.session import scratch_dir


class Staging:
    """A new folder under the session's shared checkpoint folder, for one run of a job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = scratch_dir(spark, job)
        self._saved: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as a scan of the written files."""
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        self._saved[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote and that no later step reads."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._saved.pop(name))
            path.getFileSystem(conf).delete(path, True)
