"""Incremental exact deduplication of an append-only document directory, using stateful streaming.

1. Each new document is hashed once, and its digest, id and locator are appended to ``sightings``.
2. These records update the per-digest state, which is stored in RocksDB and never expires. It holds
   the record count and the id and locator of the canonical document (``keeper``).
3. A non-canonical record is a *duplicate candidate*. Its full content is read by locator and compared
   byte for byte with the canonical document. Digests with hash collisions are regrouped by content.

Candidates are verified once per run rather than per micro-batch, so a backfill does not reread old files
for every batch. Only candidate text is shuffled, and only after map-side deduplication.
Only built-in Spark operations are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, sha2, struct, translate, unhex
from pyspark.sql.types import LongType, StringType, StructType

from waxledger.llm.documents import text_or_empty
from waxledger.llm.selection import filter_by_locator
from waxledger.operators.combine import union_all
from waxledger.operators.skew import salted_join
from waxledger.session import unless_set
from waxledger.sources import files, scratch
from waxledger.sources.locators import locator, read_by_locators
from waxledger.streaming import feeds

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

DOCUMENT_SCHEMA = StructType().add("doc_id", LongType()).add("text", StringType())
LOCATOR_TYPE = "struct<file: string, row: bigint>"
SCHEMAS = {
    "sightings": f"digest binary, doc_id bigint, locator {LOCATOR_TYPE}, run int",
    "entries": f"digest binary, size bigint, keeper struct<doc_id: bigint, locator: {LOCATOR_TYPE}>, run int",
    "collisions": "digest binary",
}


def fold_ascii_case(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, UPPER_CASE, UPPER_CASE.lower())


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(text, 256))


def _group_state_aggregates() -> list[Column]:
    return [
        count("*").alias("size"),
        F.max(struct("doc_id", "locator")).alias("keeper"),
    ]


@dataclass(frozen=True)
class Deduplicator:
    """Deduplicates the Parquet files at ``docs_path``, which must be immutable, and stores its state in ``folder``.

    Documents are duplicates if their text is byte-identical after ``normalise``. ``digest`` only selects candidates,
    so a weak hash costs time but never changes the groups. Neither function may change for an existing ``folder``.
    """

    spark: SparkSession
    docs_path: str
    folder: str
    normalise: Callable[[Column], Column] = fold_ascii_case
    digest: Callable[[Column], Column] = sha256
    bytes_per_batch: int | None = None

    def catch_up(self) -> Deduplicator:
        """Ingest files added since the last call and verify their duplicate candidates. Safe to retry on failure."""
        run_id = 1 + self._last_checked_run()
        docs = feeds.read_parquet_stream(
            self.spark, self.docs_path, DOCUMENT_SCHEMA, self.bytes_per_batch
        )
        digest = self.digest(self._content()).alias("digest")
        doc_digests = docs.select(digest, "doc_id", locator(), lit(run_id).alias("run"))
        feeds.catch_up(
            self.spark,
            feeds.append_to_table(doc_digests, self._path("sightings")),
            self._path("reading"),
        )
        self._update_state()
        self._check_hits(run_id)
        return self

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` per verified document.

        Each duplicate group keeps the row with the largest ``doc_id``, with nulls sorting lowest. Ties,
        such as duplicate rows, go to the last row in file order, so each group keeps exactly one row.
        Null text is treated as empty. Columns other than ``doc_id`` and ``text`` are not read.
        """
        is_verified = col("run") <= self._last_checked_run()
        doc_digests = self._read("sightings").filter(is_verified)
        collisions = self._read("collisions")
        grouped = salted_join(
            doc_digests,
            self._latest(self._read("entries").filter(is_verified)),
            "digest",
        )
        if not collisions.isEmpty():
            regrouped = self._grouped_by_bytes(
                salted_join(doc_digests, collisions, "digest", "left_semi")
            )
            grouped = salted_join(
                grouped, collisions, "digest", "left_anti", keys_from=doc_digests
            ).unionByName(regrouped)
        return grouped.select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            col("size").alias("group_size"),
            (col("locator") == col("keeper.locator")).alias("kept"),
            lower(F.hex("digest")).alias("digest"),
            "locator",
        )

    def _update_state(self) -> None:
        """Update the per-digest state with new records and append the changed rows to ``entries``.

        Partial aggregation means each task shuffles only one row per digest, even for hot keys.
        """
        doc_digests = feeds.read_parquet_stream(
            self.spark,
            self._path("sightings"),
            SCHEMAS["sightings"],
            self.bytes_per_batch,
        )
        state = doc_digests.groupBy("digest").agg(
            *_group_state_aggregates(), F.max("run").alias("run")
        )
        writer = state.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self._append("entries", batch_df)
        )
        with unless_set(self.spark, feeds.ROCKSDB_STATE_STORE_CONFIG):
            feeds.catch_up(self.spark, writer, self._path("state"))

    def _check_hits(self, run_id: int) -> None:
        """Compare this run's candidates with each other and with prior canonical documents; record hash collisions."""
        entries = self._read("entries")
        is_new = col("run") == run_id
        with scratch.workspace(self.spark, "hits") as workspace:
            candidate_digests = workspace.materialize(
                entries.filter(is_new & (col("size") > 1)).select("digest").distinct()
            )
            new_candidates = salted_join(
                self._read("sightings").filter(is_new),
                candidate_digests,
                "digest",
                "left_semi",
            )
            previous_state = self._latest(
                entries.filter(~is_new).join(candidate_digests, "digest", "left_semi")
            )
            locators = new_candidates.select("locator").union(
                previous_state.select("keeper.locator")
            )
            content_batches = [
                workspace.materialize(docs.select(self._content()).distinct())
                for docs in read_by_locators(locators, DOCUMENT_SCHEMA)
            ]
            if content_batches:
                distinct_content = (
                    union_all(content_batches).distinct()
                    if content_batches[1:]
                    else content_batches[0]
                )
                counts = distinct_content.groupBy(
                    self.digest(col("content")).alias("digest")
                ).count()
                self._append("collisions", counts.filter("count > 1").select("digest"))
        files.write_text(self.spark, self._path(f"checked/{run_id}"), "")

    def _grouped_by_bytes(self, doc_digests: DataFrame) -> DataFrame:
        """Group records by normalised content and add each group's ``size`` and ``keeper``."""
        doc_batches = [
            scratch.materialize(
                docs.select("doc_id", "locator", self._content()), "collided"
            )
            for docs in read_by_locators(doc_digests, DOCUMENT_SCHEMA)
        ]
        members = union_all(doc_batches)
        groups = salted_join(
            members,
            members.groupBy("content").agg(*_group_state_aggregates()),
            "content",
        )
        return doc_digests.join(groups.select("locator", "size", "keeper"), "locator")

    @staticmethod
    def _latest(entries: DataFrame) -> DataFrame:
        """Return the latest entry per digest: the largest, as groups only grow. Replayed batches have no effect."""
        return (
            entries.groupBy("digest")
            .agg(F.max(struct("size", "keeper")).alias("last"))
            .select("digest", "last.*")
        )

    def _last_checked_run(self) -> int:
        return max(
            map(int, files.list_names(self.spark, self._path("checked"))), default=0
        )

    def _content(self) -> Column:
        return self.normalise(text_or_empty()).alias("content")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _read(self, name: str) -> DataFrame:
        paths = [self._path(name)] if files.exists(self.spark, self._path(name)) else []
        return self.spark.read.schema(SCHEMAS[name]).parquet(*paths)

    def _append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self._path(name))


def remove_exact_duplicates(
    docs: DataFrame, normalise: Callable[[Column], Column] = fold_ascii_case
) -> DataFrame:
    """Deduplicate ``docs`` with a ``Deduplicator``, preserving all input columns regardless of their names.

    The streaming source requires immutable files, so the input is first staged in shared storage.
    """
    spark = docs.sparkSession
    other_cols = [name for name in docs.columns if name != "text"]
    staging_dir = scratch.new_temporary_folder(spark, "exact-dedup")
    passthrough = struct(*[docs[f"`{name}`"] for name in other_cols]).alias("rest")
    packed = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), "text", passthrough
    )
    packed.write.parquet(f"{staging_dir}/docs")
    dedup_results = (
        Deduplicator(spark, f"{staging_dir}/docs", staging_dir, normalise)
        .catch_up()
        .verdicts()
    )
    staged = (
        spark.read.schema(packed.schema)
        .parquet(f"{staging_dir}/docs")
        .select("text", "rest", locator())
    )
    deduplicated = filter_by_locator(staged, dedup_results.filter("kept"))
    return deduplicated.select(
        *[
            col("text") if name == "text" else col("rest")[name].alias(name)
            for name in docs.columns
        ]
    )
