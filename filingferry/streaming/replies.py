"""Streaming jobs over the API reply and dataset ticket logs."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingferry.functions.fields import FILING_FIELDS, Field
from filingferry.functions.numbers import total_amount
from filingferry.operators.replies import explode_records, is_successful, parse_replies
from filingferry.operators.usage import CALL_ORDER, logged_calls
from filingferry.sources.stored_table import CommitMetadata, StoredTable
from filingferry.streaming.base import StreamJob


class PageRecords(StreamJob):
    """Appends each successful reply's typed records exactly once and quarantines other replies."""

    def __init__(self, workspace: str, fields: Sequence[Field] = FILING_FIELDS):
        super().__init__(workspace)
        self._fields = fields

    def quarantine(self, spark: SparkSession) -> StoredTable:
        """Return the table of unsuccessful replies, including their status and body."""
        return StoredTable(spark, f"{self.workspace}/quarantine")

    def changes(self, pages: DataFrame) -> DataFrame:
        replies = parse_replies(pages, self._fields).select(
            "reply_id",
            "query_id",
            "page_no",
            "status",
            "error_text",
            "records",
            F.when(~is_successful(), F.col("body")).alias("body"),
        )
        return replies.dropDuplicates(["reply_id"])

    def apply(
        self, changes: DataFrame, table: StoredTable, metadata: CommitMetadata
    ) -> None:
        quarantine = self.quarantine(changes.sparkSession)
        if quarantine.notes() != metadata:
            quarantine.append(
                changes.filter(~is_successful()).drop("records"), metadata
            )
        records = explode_records(changes, "reply_id", "query_id", "page_no")
        field_cols = [field.column for field in self._fields]
        table.append(
            records.select("reply_id", "pos", "query_id", "page_no", *field_cols),
            metadata,
        )


class AccountBalances(StreamJob):
    """Tracks each account's call count, total charges and latest balance, flagging low balances."""

    partition_by = "bucket"

    def __init__(
        self, workspace: str, low_balance: Decimal = Decimal(3), n_buckets: int = 16
    ):
        super().__init__(workspace)
        self._low_balance = low_balance
        self._n_buckets = n_buckets

    def changes(self, pages: DataFrame, tickets: DataFrame) -> DataFrame:
        balance = F.col("remaining_balance")
        latest_balance = F.max(
            F.when(balance.isNotNull(), F.struct(*CALL_ORDER, balance))
        )
        is_low = F.coalesce(F.col("balance") < self._low_balance, F.lit(False))
        return (
            logged_calls(pages, tickets)
            .dropDuplicates(["call_kind", "call_id"])
            .groupBy("account_id")
            .agg(
                F.count("*").alias("n_calls"),
                total_amount("total_charge").alias("total_charge"),
                latest_balance["remaining_balance"].alias("balance"),
                latest_balance["received_at"].alias("balance_at"),
            )
            .withColumn("is_low", is_low)
        )

    def apply(
        self, changes: DataFrame, table: StoredTable, metadata: CommitMetadata
    ) -> None:
        # The bucket count is fixed when the table is created.
        n_buckets = table.notes().get("n_buckets", self._n_buckets)
        bucketed = changes.withColumn(
            self.partition_by, F.pmod(F.hash("account_id"), n_buckets)
        )
        table.upsert(
            bucketed, ["account_id"], notes={**metadata, "n_buckets": n_buckets}
        )
