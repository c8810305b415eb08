"""The statistics index, backed by Elasticsearch or a file-based keyed table.

Both backends upsert documents by id. Language statistics documents have the fields ``count``, ``lang`` and
``window-start``. They are passed in and returned as DataFrames of counts, with the columns
``window_start_ms``, ``lang`` and ``doc_count``.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from chattermill.functions.formats import stats_document_fields, stats_document_id
from chattermill.settings import Settings
from chattermill.sinks.keyed_table import KeyedTable

_COUNT_DOCUMENT_SCHEMA = (
    StructType()
    .add("count", LongType())
    .add("lang", StringType())
    .add("window-start", LongType())
)


class Index(ABC):
    """Common interface for index backends."""

    @abstractmethod
    def put(self, documents: DataFrame, label: str | None = None) -> None:
        """Upsert each row's ``document`` struct by ``id``."""

    @abstractmethod
    def read_documents(self, schema: str | StructType) -> DataFrame:
        """Read all documents, selecting the fields in ``schema``."""

    def upsert(self, counts_df: DataFrame, label: str | None = None) -> None:
        """Upsert one document per row of counts."""
        document = F.struct(*stats_document_fields())
        self.put(
            counts_df.select(
                stats_document_id().alias("id"), document.alias("document")
            ),
            label,
        )

    def read(self) -> DataFrame:
        """Read the counts per window and language."""
        documents = self.read_documents(_COUNT_DOCUMENT_SCHEMA)
        return documents.select("window-start", "lang", "count").toDF(
            "window_start_ms", "lang", "doc_count"
        )


class FolderIndex(Index):
    """A file-based index of JSON documents, deduplicated by id to keep the latest commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.documents = KeyedTable(
            spark,
            path,
            "id string, source string, commit bigint",
            _get_latest_documents,
            "commit",
        )

    def put(self, documents: DataFrame, label: str | None = None) -> None:
        """Upsert each row's ``document`` struct by ``id``."""
        self.documents.upsert(
            documents.select("id", F.to_json("document").alias("source")), label
        )

    def read_documents(self, schema: str | StructType) -> DataFrame:
        """Read the fields in ``schema`` from a snapshot of the index; later writes do not affect the result."""
        return (
            self.documents.read()
            .select(F.from_json("source", schema).alias("document"))
            .select("document.*")
        )


@dataclass(frozen=True)
class ElasticsearchIndex(Index):
    """An Elasticsearch index; needs the ``elasticsearch-spark`` package and ``conf/index-mapping.json``."""

    spark: SparkSession
    settings: Settings

    def options(self) -> dict[str, str]:
        """Return the connector options, passing through every ``es.`` setting."""
        options = {
            "es.resource": self.settings.index_name,
            "es.mapping.id": "id",
            "es.mapping.exclude": "id",
        }
        if self.settings.index_batch_size:
            options["es.batch.size.entries"] = str(self.settings.index_batch_size)
        return {
            **options,
            "es.mapping.date.rich": "false",
            **self.settings.options_for("es."),
        }

    def put(self, documents: DataFrame, label: str | None = None) -> None:
        """Upsert each ``document``. The label is unused because writes by id are already idempotent."""
        writer = documents.select("id", "document.*").write.format(
            "org.elasticsearch.spark.sql"
        )
        writer.options(**self.options()).mode("append").save()

    def read_documents(self, schema: str | StructType) -> DataFrame:
        """Read the fields in ``schema`` lazily; the result reflects the index at evaluation time."""
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        documents = (
            self.spark.read.format("org.elasticsearch.spark.sql")
            .options(**self.options())
            .load()
        )
        return documents.select(
            *(documents[field.name].cast(field.dataType) for field in fields)
        )


def open_stats_index(spark: SparkSession, settings: Settings) -> Index:
    """Return the configured index: Elasticsearch if ``es.nodes`` is set, otherwise file-based."""
    if "es.nodes" in settings.connector_options:
        return ElasticsearchIndex(spark, settings)
    return FolderIndex(spark, settings.folder("indexes", settings.index_name))


def _get_latest_documents(documents: DataFrame) -> DataFrame:
    return documents.groupBy("id").agg(
        F.max_by("source", "commit").alias("source"), F.max("commit").alias("commit")
    )
