"""Spark data source for the paginated service."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from filingferry.sources.paging import DEFAULT_PAGE_SIZE, Params, iter_pages
from filingferry.sources.service import PagedService, WebService


class PagedSource(DataSource):
    """``spark.read.format("paged_json")``: one row ``(slice_no, page_no, body)`` per response.

    The options are ``url``, ``api_key``, ``table``, ``page_size`` and ``slices``, a JSON list with
    the request parameters of each partition. Filters are passed as options instead of pushed down,
    because Spark 4.1 leaks pushed filters from one query into the next on the same reader.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return "slice_no int, page_no int, body string"

    def service(self) -> PagedService:
        """Return the service to fetch pages from."""
        return WebService(self.options["url"], self.options.get("api_key"))

    def reader(self, schema: StructType) -> DataSourceReader:
        page_params = {
            "page": "1",
            "pageSize": self.options.get("page_size", str(DEFAULT_PAGE_SIZE)),
        }
        slices = [
            page_params | params
            for params in json.loads(self.options.get("slices", "[{}]"))
        ]
        return _PageReader(self.service(), self.options["table"], slices)


@dataclass
class _PageReader(DataSourceReader):
    service: PagedService
    table: str
    slices: Sequence[Params]

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(slice_no) for slice_no in range(len(self.slices))]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        schema = pa.schema(
            {"slice_no": pa.int32(), "page_no": pa.int32(), "body": pa.string()}
        )
        for page in iter_pages(self.service, self.table, self.slices[partition.value]):
            yield pa.RecordBatch.from_pylist(
                [{"slice_no": partition.value, **vars(page)}], schema
            )


def read_pages(
    spark: SparkSession, service: PagedService, table: str, slices: Sequence[Params]
) -> DataFrame:
    """Read pages through a :class:`PagedSource` bound to the given ``service``."""
    format_name = f"{PagedSource.name()}_{uuid4().hex}"

    class BoundSource(PagedSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def service(self) -> PagedService:
            return service

    spark.dataSource.register(BoundSource)
    return spark.read.load(format=format_name, table=table, slices=json.dumps(slices))
