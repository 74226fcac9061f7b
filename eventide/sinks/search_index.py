"""Bulk indexing of documents into a search index.

Every document carries its id, so a retried task or a rerun overwrites the
same documents instead of adding copies. Writes are bulk requests of
``batch_size`` documents from each task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from eventide.session import ship_package


def index_documents(docs: DataFrame, client_factory: Callable, index: str = "my-index",
                    doc_type: str = "my-type", batch_size: int = 1000) -> None:
    """Index ``docs(doc_id, source)``; the client needs
    ``bulk(index, doc_type, [(doc_id, source_json), ...])``."""

    ship_package(docs.sparkSession)

    def write(rows):
        client = client_factory()
        batch = []
        for row in rows:
            batch.append((row["doc_id"], row["source"]))
            if len(batch) >= batch_size:
                client.bulk(index, doc_type, batch)
                batch = []
        if batch:
            client.bulk(index, doc_type, batch)

    docs.select("doc_id", "source").foreachPartition(write)
