"""Search documents and messages.

A document is ``(_index, _id, _source)`` with ``_source`` a JSON object;
a message is ``(topic, key, value)``. Building them is plain column work;
delivery runs inside tasks (``mapInPandas``), one bounded bulk request at a
time, so no document ever passes through the Spark driver.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemart.functions.cells import typed_json_object
from cinemart.functions.cleaning import NULL_MARKER
from cinemart.sources.raw import target_name

# Executors receive this module's delivery code by value, so sending needs
# no package installed on the cluster.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                "dateFormat": "yyyy-MM-dd"}


def source_json(df: DataFrame, exclude: tuple[str, ...] = ()) -> Column:
    """Every column as a JSON object, nulls written out, ISO dates and times."""
    cols = [c for c in df.columns if c not in exclude]
    return F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTIONS)


def _part(col: str, null_as: str, empty_too: bool = False) -> Column:
    c = F.col(col).cast("string")
    missing = c.isNull() | (c == "") if empty_too else c.isNull()
    return F.when(missing, F.lit(null_as)).otherwise(c)


def document_id(mart: str) -> Column:
    """The stable document id of a mart row."""
    if mart in ("titles_enriched", "movie_credits"):
        return F.col("tconst")
    if mart == "episode_enriched":
        return F.col("episode_tconst")
    if mart == "movie_matches":
        return F.col("diary_id").cast("string")
    if mart == "director_credits":
        return F.concat(_part("director_nconst", ""), F.lit("::"), _part("dop_nconst", "none", empty_too=True))
    if mart == "episode_credits":
        parts = ["episode_tconst", "person_nconst", "credit_type", "job", "characters"]
        return F.concat_ws("::", *[_part(p, "") for p in parts])
    if mart == "series_people_rollup":
        return F.concat_ws("::", *[_part(p, "None") for p in ("series_tconst", "person_nconst", "credit_type")])
    if mart == "series_akas":
        return F.concat_ws("::", *[_part(p, "na", empty_too=True)
                                   for p in ("episode_tconst", "region", "language")])
    if mart == "diary_rollup":
        return F.concat_ws("::", _part("metric_type", ""), _part("metric_key", ""))
    raise ValueError(f"no document id rule for {mart}")


def to_documents(mart_df: DataFrame, mart: str, index: str) -> DataFrame:
    """One search document per mart row."""
    return mart_df.select(F.lit(index).alias("_index"), document_id(mart).alias("_id"),
                          source_json(mart_df).alias("_source"))


def raw_cell_id(col: str) -> Column:
    """A raw cell used as an id or key: null when '' or ``\\N``."""
    c = F.col(col)
    return F.when(c.isNull() | (c == "") | (c == F.lit(NULL_MARKER)), F.lit(None).cast("string")).otherwise(c)


def dump_documents(raw: DataFrame, table: str, id_column: str | None = None, op: str = "index",
                   prefix: str = "movies") -> DataFrame:
    """Typed JSON documents for one raw dump, for an index named after the file.

    With an id column, rows sharing an id collapse: ``index`` keeps the last
    in file order (later writes replace earlier ones), ``create`` the first.
    """
    if op not in ("index", "create"):
        raise ValueError("op must be 'index' or 'create'")
    fields = [c for c in raw.columns if c != "line_no"]
    docs = raw.select(
        F.lit(target_name(table, prefix)).alias("_index"), "line_no",
        (raw_cell_id(id_column) if id_column else F.lit(None).cast("string")).alias("_id"),
        typed_json_object(fields).alias("_source"))
    if id_column is None:
        return docs
    from pyspark.sql import Window

    order = F.col("line_no").desc() if op == "index" else F.col("line_no").asc()
    w = Window.partitionBy("_id").orderBy(order)
    keyed = docs.filter(F.col("_id").isNotNull()).withColumn("_r", F.row_number().over(w)) \
        .filter(F.col("_r") == 1).drop("_r")
    return keyed.unionByName(docs.filter(F.col("_id").isNull()))


def dump_messages(raw: DataFrame, table: str, topic: str, key_column: str | None = None) -> DataFrame:
    """One keyed JSON message per raw row; nothing is dropped or merged."""
    fields = [c for c in raw.columns if c != "line_no"]
    key = raw_cell_id(key_column) if key_column and key_column in raw.columns else F.lit(None).cast("string")
    return raw.select(F.lit(topic).alias("topic"), F.lit(table).alias("table_name"), "line_no",
                      key.alias("key"), typed_json_object(fields).alias("value"))


KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.linger.ms": "50",
    "kafka.batch.size": "131072",
    "kafka.compression.type": "none",
}


def publish_messages(messages: DataFrame, bootstrap_servers: str) -> None:
    """Write messages to their topics; every write waits for all in-sync replicas."""
    writer = messages.select("topic", "key", "value").write.format("kafka") \
        .option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in KAFKA_PRODUCER_OPTIONS.items():
        writer = writer.option(k, v)
    writer.save()


class BulkClient(Protocol):
    def bulk(self, index: str, actions: list[dict]) -> list[dict]:
        """Send one bulk request; return one result per action:
        ``{"ok": bool, "status": int, "error": {"type":..., "reason":...} | None}``."""


STATUS_SCHEMA = ("_index string, _id string, ok boolean, status int, error_type string, error_reason string, "
                 "exception string, attempts int")


def _batches(pdf: pd.DataFrame, chunk: int, max_bytes: int) -> Iterator[pd.DataFrame]:
    start, size = 0, 0
    for i, src in enumerate(pdf["_source"].tolist()):
        n = len(src.encode("utf-8")) if src is not None else 0
        if i > start and (i - start >= chunk or size + n > max_bytes):
            yield pdf.iloc[start:i]
            start, size = i, 0
        size += n
    if start < len(pdf):
        yield pdf.iloc[start:]


class ConnectionFailure(Exception):
    """A transient failure to reach the search service."""


def write_documents(docs: DataFrame, client_factory: Callable[[], BulkClient], op: str = "index",
                    chunk: int = 500, max_bytes: int = 10 * 1024 * 1024, retries: int = 5,
                    backoff_seconds: float = 5.0) -> DataFrame:
    """Bulk-send documents from every partition; one status row per document.

    Requests hold at most ``chunk`` documents and ``max_bytes`` of source.
    A connection failure is retried up to ``retries`` attempts with a doubling
    back-off; a document the service rejects is reported, not retried.
    Documents keep stable ids, so a retried task re-indexes idempotently.
    """
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            for (index,), group in pdf.groupby(["_index"], sort=False):
                for part in _batches(group, chunk, max_bytes):
                    actions = [{"op": op, "_id": i, "_source": s} for i, s in zip(part["_id"], part["_source"])]
                    attempt, wait, results, failure = 0, backoff_seconds, None, None
                    while attempt < retries:
                        attempt += 1
                        try:
                            results = client.bulk(index, actions)
                            failure = None
                            break
                        except ConnectionFailure as exc:
                            failure = exc
                            if attempt < retries:
                                time.sleep(wait)
                                wait *= 2
                    rows = []
                    for k, a in enumerate(actions):
                        if results is None:
                            rows.append((index, a["_id"], False, None, None, None, str(failure), attempt))
                        else:
                            r = results[k]
                            err = r.get("error") or {}
                            rows.append((index, a["_id"], bool(r.get("ok")), r.get("status"), err.get("type"),
                                         err.get("reason"), None, attempt))
                    yield pd.DataFrame(rows, columns=["_index", "_id", "ok", "status", "error_type",
                                                      "error_reason", "exception", "attempts"])

    return docs.select("_index", "_id", "_source").mapInPandas(send, STATUS_SCHEMA)


def index_summary(status: DataFrame) -> DataFrame:
    """Per index: documents indexed and errors."""
    return status.groupBy("_index").agg(F.count_if(F.col("ok")).alias("indexed"),
                                        F.count_if(~F.col("ok")).alias("errors")).withColumnRenamed("_index", "index")


def fail_on_errors(summary: DataFrame) -> DataFrame:
    """Fail the run if any document failed (the summary has one row per index)."""
    bad = summary.filter(F.col("errors") > 0).collect()
    if bad:
        raise RuntimeError("bulk indexing failed: " + ", ".join(f"{r['index']}={r['errors']}" for r in bad))
    return summary


def write_bulk_files(docs: DataFrame, path: str, op: str = "index") -> None:
    """Write documents as bulk-format NDJSON text files (action line, then
    source line) for an offline bulk upload; each task writes its own files."""
    action = F.to_json(F.create_map(F.lit(op), F.struct(F.col("_index"), F.col("_id"))))
    lines = docs.select(F.concat_ws("\n", action, F.col("_source")).alias("value"))
    lines.write.mode("overwrite").text(path)


def reject_reason() -> Column:
    """First available of: exception, 'type: reason', 'status=n', 'unknown'."""
    return F.coalesce(
        F.col("exception"),
        F.when(F.col("error_type").isNotNull() & F.col("error_reason").isNotNull(),
               F.concat(F.col("error_type"), F.lit(": "), F.col("error_reason"))),
        F.when(F.col("error_reason").isNotNull(), F.col("error_reason")),
        F.when(F.col("error_type").isNotNull(), F.col("error_type")),
        F.when(F.col("status").isNotNull(), F.concat(F.lit("status="), F.col("status").cast("string"))),
        F.lit("unknown"))


def rejects(status: DataFrame) -> DataFrame:
    """Dead-letter rows for documents that were not indexed."""
    return status.filter(~F.col("ok")).select(
        F.col("_index").alias("file"), "_id", reject_reason().alias("error_reason"),
        F.to_json(F.struct("status", "error_type", "error_reason", "exception", "attempts")).alias("bulk_result"))


def reject_samples(dead_letters: DataFrame, n: int = 10) -> DataFrame:
    """At most ``n`` dead-letter rows per file (per-file top-n, never a whole file)."""
    from pyspark.sql import Window

    w = Window.partitionBy("file").orderBy("_id")
    return dead_letters.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")


def load_summary(counts: DataFrame, dry_run: bool = False) -> DataFrame:
    """Per file and in total: rows, indexed, errors and status.

    ``counts`` has ``file``, ``target``, ``rows``, ``indexed``, ``errors``.
    """
    total = counts.agg(F.sum("rows").alias("rows"), F.sum("indexed").alias("indexed"),
                       F.sum("errors").alias("errors")).select(
        F.lit(None).cast("string").alias("file"), F.lit(None).cast("string").alias("target"), "rows", "indexed",
        "errors")
    both = counts.select("file", "target", "rows", "indexed", "errors").unionByName(total)
    status = F.lit("dry-run") if dry_run else F.when(F.col("errors") > 0, "failed").otherwise("ok")
    return both.select("file", "target", F.col("rows").cast("long").alias("rows"),
                       F.col("indexed").cast("long").alias("indexed"), F.col("errors").cast("long").alias("errors"),
                       status.alias("status"))
