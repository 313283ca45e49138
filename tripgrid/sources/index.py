"""Search-index sink.

With ``nodes`` set, documents go through the public Elasticsearch Spark connector
(``org.elasticsearch.spark.sql``), using the document id column as ``es.mapping.id``
so a replayed batch overwrites instead of duplicating.  Without it, ``path`` holds
bulk files: each micro-batch overwrites its own ``batch=<id>`` folder of JSON
documents, compressed as they name every field again, and reading the index keeps the latest document per id.  Both ways
make a streaming write idempotent per batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

ES_FORMAT = "org.elasticsearch.spark.sql"


@dataclass(frozen=True)
class SearchIndex:
    """A search index ``name`` on Elasticsearch ``nodes``, or kept as bulk files under ``path``."""

    name: str
    nodes: str | None = None
    path: str | None = None
    options: dict = field(default_factory=dict)

    def write_batch(self, docs: DataFrame, batch_id: int, id_col: str) -> None:
        """Write one batch of documents keyed by ``id_col``."""
        if self.nodes:
            writer = (
                docs.write.format(ES_FORMAT)
                .option("es.nodes", self.nodes)
                .option("es.resource", self.name)
                .option("es.mapping.id", id_col)
                .mode("append")
            )
            for k, v in self.options.items():
                writer = writer.option(k, v)
            writer.save()
            return
        target = f"{self.path.rstrip('/')}/{self.name}/batch={batch_id}"
        docs.withColumn("_doc_id", F.col(id_col).cast("string")).write.mode("overwrite").option("compression", "gzip").json(target)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Current index content: one document per id, the latest batch winning."""
        if self.nodes:
            reader = spark.read.format(ES_FORMAT).option("es.nodes", self.nodes)
            return reader.load(self.name).select(*schema.fieldNames())
        stored = StructType(schema.fields + [StructField("_doc_id", StringType())])
        docs = spark.read.schema(stored).json(f"{self.path.rstrip('/')}/{self.name}")
        latest = docs.groupBy("_doc_id").agg(
            F.max_by(F.struct(*schema.fieldNames()), F.col("batch")).alias("doc")
        )
        return latest.select("doc.*")
