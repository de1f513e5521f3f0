"""Incremental secret scanning over all historical versions of a set of files.

Each file version is content-addressed: its ``blob`` is the SHA-256 of its text. A ledger records
the rule versions each blob has been scanned with and their findings. A scan processes only the
(blob, rule version) pairs missing from the ledger, then joins the findings back to every path that
references the blob. The ledger stores offsets, never the secrets themselves.

Null texts are treated as empty strings. Every row gets its findings regardless of its other
columns, including duplicate rows. Output columns overwrite columns of the same name, and an empty
input adds nothing to the ledger.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    first,
    flatten,
    lit,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
)

from gaugeline.llm.documents import BatchColumns, flat_map_batches, deduplicate_by_id
from gaugeline.llm.secret_rules import RULES, Rule
from gaugeline.operators.relational import (
    HotKeySalting,
    join_summaries,
    broadcast_if_small,
)
from gaugeline.session import materialise
from gaugeline.sources.folders import AppendTable, scratch_tables

_ENTRY_SCHEMA = (
    "blob binary, rules array<string>, "
    "findings array<struct<rule string, kind string, start long, end long>>"
)


class SecretLedger:
    """An append-only table with one entry per blob scan. Concurrent writers are not supported."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES
    ) -> None:
        self.spark = spark
        self.rules = {rule.version: rule for rule in rules}
        self.table = AppendTable(spark, path, _ENTRY_SCHEMA)

    def scan(self, file_versions: DataFrame) -> DataFrame:
        """Scan ``file_versions``, replacing its ``text`` column with ``blob`` and ``findings``.

        Each finding has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Findings
        are sorted by start, then by rule order. Findings from retired rule versions are excluded.
        """
        hashed_df = file_versions.drop("findings").withColumn("blob", _blob_hash())
        paths_df = materialise(hashed_df.drop("text"), "paths")
        self._scan_unseen(hashed_df.select("blob", "text"), paths_df.select("blob"))
        packed_df = paths_df.select(
            "blob", struct("*").alias("row"), "_metadata.row_index"
        )
        salting = HotKeySalting.of(paths_df, ["blob"], "row_index")
        joined_df = join_summaries(packed_df, self._findings(), ["blob"], salting)
        return joined_df.select(
            "row.*", coalesce("findings", array()).alias("findings")
        )

    def _versions(self) -> Column:
        return array(*map(lit, self.rules)).cast("array<string>")

    def _scan_unseen(self, texts_df: DataFrame, blobs_df: DataFrame) -> None:
        """Scan and record each blob that is missing a rule version. A failed scan adds nothing."""
        if not self.table.writes():
            self._record(
                deduplicate_by_id(texts_df, "blob").withColumn(
                    "rules", self._versions()
                )
            )
            return
        ledger_df = self.table.read().select(
            "blob", "rules", lit(False).alias("wanted")
        )
        requested_df = blobs_df.withColumn("wanted", lit(True))
        missing_rules = array_except(self._versions(), flatten(collect_list("rules")))
        pending_df = (
            ledger_df.unionByName(requested_df, allowMissingColumns=True)
            .groupBy("blob")
            .agg(missing_rules.alias("rules"), F.max("wanted").alias("wanted"))
            .filter(col("wanted") & (size("rules") > 0))
        )
        with scratch_tables(self.spark) as stage:
            pending_df = stage(
                pending_df.select("blob", array_join("rules", "\n").alias("rules"))
            )
            if not pending_df.isEmpty():
                unscanned_df = texts_df.join(broadcast_if_small(pending_df), "blob")
                rules = split(first("rules"), "\n").alias("rules")
                self._record(
                    unscanned_df.groupBy("blob").agg(first("text").alias("text"), rules)
                )

    def _record(self, unscanned_df: DataFrame) -> None:
        rules = self.rules

        def scan_batch(batch: pa.RecordBatch) -> BatchColumns:
            pending_rules = batch["rules"].to_pylist()
            findings = [[] for _ in pending_rules]
            for version, rule in rules.items():
                row_indices = [
                    i for i, versions in enumerate(pending_rules) if version in versions
                ]
                for i, start, end in rule.find(
                    batch["text"].take(pa.array(row_indices, pa.int32()))
                ):
                    findings[row_indices[i]].append((version, rule.kind, start, end))
            return [batch["blob"], pending_rules, findings]

        self.table.append(
            flat_map_batches(unscanned_df, scan_batch, _ENTRY_SCHEMA, slice_bytes=2**23)
        )

    def _findings(self) -> DataFrame:
        """Return the active rules' sorted findings for each blob with any recorded findings."""

        def add_sort_key(finding: Column) -> Column:
            rule_position = array_position(self._versions(), finding.rule).alias(
                "place"
            )
            return struct(
                finding.start,
                rule_position,
                finding.dropFields("rule").alias("finding"),
            )

        sorted_findings = sort_array(
            transform(flatten(collect_list("findings")), add_sort_key)
        )
        active_findings = F.filter(
            sorted_findings, lambda entry: entry.place > 0
        ).getField("finding")
        ledger_df = self.table.read().filter(size("findings") > 0)
        return ledger_df.groupBy("blob").agg(active_findings.alias("findings"))


def _blob_hash() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))
