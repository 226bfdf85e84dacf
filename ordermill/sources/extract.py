"""Source exports from the order system: an initial load of five datasets and incremental loads for four of them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ordermill.operators.frames import union_all
from ordermill.operators.loads import FIRST_LOAD, LOAD_NO, get_load_numbers
from ordermill.sources.files import HadoopFileSystem, join_path, fingerprint_path


@dataclass(frozen=True)
class Dataset:
    """Definition of a source dataset in the order system.

    Attributes:
        name: Table name used in every layer.
        key: Business key columns. The source does not enforce uniqueness.
        schema: Export schema. Streaming jobs declare it explicitly; batch jobs infer the schema from the files.
        first_files: Candidate names of the Parquet dataset containing the initial load.
        updates_file: Parquet dataset containing the incremental loads, or None if every load is a full snapshot.
    """

    name: str
    key: tuple[str, ...]
    schema: str
    first_files: tuple[str, ...]
    updates_file: str | None = None

    @property
    def title(self) -> str:
        """The display name, such as `Order Details`."""
        return self.name.replace("_", " ").title()

    @property
    def comes_whole(self) -> bool:
        """Whether every load is a full snapshot rather than incremental."""
        return self.updates_file is None

    @property
    def load_schema(self) -> str:
        """The export schema plus the load number column."""
        return f"{self.schema}, {LOAD_NO} int"


CUSTOMERS = Dataset(
    name="customers",
    key=("id",),
    schema="id bigint, type string, status string, CreatedOn date",
    first_files=("raw_customers.parquet", "customers"),
    updates_file="customer_updates.parquet",
)
ADDRESSES = Dataset(
    name="addresses",
    key=("id",),
    schema="id bigint, addressline string, city string, state string, country string, createdOn date",
    first_files=("raw_addresses.parquet", "address"),
    updates_file="address_updates.parquet",
)
ITEMS = Dataset(
    name="items",
    key=("id",),
    schema="id bigint, Descriptions string, Codes string, price double",
    first_files=("raw_items.parquet", "items"),
    updates_file="item_updates.parquet",
)
ORDERS = Dataset(
    name="orders",
    key=("id",),
    schema=(
        "id bigint, customerId bigint, addressId bigint, "
        "createdOn timestamp_ntz, deliveryDate timestamp_ntz, deliveredOn timestamp_ntz"
    ),
    first_files=("raw_orders.parquet", "orders"),
    updates_file="order_updates.parquet",
)
ORDER_DETAILS = Dataset(
    name="order_details",
    key=("OrderId", "ItemId"),
    schema="OrderId bigint, ItemId bigint, Quantity int",
    first_files=("raw_order_details.parquet", "orderDetails"),
)
KEYED_DATASETS = (CUSTOMERS, ADDRESSES, ITEMS, ORDERS)
DATASETS = (*KEYED_DATASETS, ORDER_DETAILS)
FACT_DATASETS = (ORDERS, ORDER_DETAILS)
ZIPS_FILE = "raw_zips.parquet"
OFFERS_FILE = "supplier_offers.parquet"
STOCK_FILE = "stock_levels.parquet"
# Exports have no load date of their own. They started on this date and arrive every two weeks.
FIRST_LOAD_DATE = date(2025, 1, 1)
DAYS_BETWEEN_LOADS = 14


class Extract:
    """Reader for a directory of exports. Files are opened lazily, and incremental load files are optional."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._files = HadoopFileSystem(spark)
        self._opened: dict[str, DataFrame] = {}

    def first(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's initial load, or the full export that replaced it, using the schema of its files."""
        return self._scan(self._first_file(dataset))

    def export_stamp(self, dataset: Dataset) -> str:
        """Return a fingerprint that changes whenever the files read by `first` change."""
        return fingerprint_path(
            self.spark, join_path(self.folder, self._first_file(dataset))
        )

    def updates(self, dataset: Dataset) -> DataFrame:
        """Read all incremental loads, including `load_no` and any columns added since the initial load."""
        if dataset.comes_whole or not self._has(dataset.updates_file):
            return (
                self.first(dataset)
                .withColumn(LOAD_NO, lit(FIRST_LOAD))
                .filter(lit(False))
            )
        return self._scan(dataset.updates_file)

    def zips(self) -> DataFrame:
        """Read the ZIP code directory that accompanies the extract."""
        return self._scan(ZIPS_FILE)

    def supplier_offers(self) -> DataFrame:
        """Read the lead times quoted by suppliers."""
        return self._scan(OFFERS_FILE)

    def stock_levels(self) -> DataFrame:
        """Read the units on hand and on order in each warehouse."""
        return self._scan(STOCK_FILE)

    def load_sizes(self, dataset: Dataset) -> dict[int, int]:
        """Return the current row count of each incremental load of a dataset, keyed by load number."""
        return dict(self.updates(dataset).groupBy(LOAD_NO).count().collect())

    def later_loads(self, datasets: Sequence[Dataset] = KEYED_DATASETS) -> list[int]:
        """Return the incremental load numbers in ascending order."""
        load_nos = get_load_numbers(
            union_all(self.updates(dataset).select(LOAD_NO) for dataset in datasets)
        )
        if load_nos and load_nos[0] <= FIRST_LOAD:
            raise ValueError(
                f"later loads are numbered from {FIRST_LOAD + 1}, but {self.folder} has {load_nos[0]}"
            )
        return load_nos

    def all_loads(self, datasets: Sequence[Dataset] = KEYED_DATASETS) -> list[int]:
        """Return the initial and incremental load numbers in ascending order."""
        return [FIRST_LOAD, *self.later_loads(datasets)]

    def load(self, dataset: Dataset, load_no: int) -> DataFrame:
        """Read a single load of a dataset."""
        if load_no == FIRST_LOAD or dataset.comes_whole:
            return self.first(dataset)
        return self.updates(dataset).filter(col(LOAD_NO) == load_no).drop(LOAD_NO)

    def deliveries(self, dataset: Dataset, max_load_no: int | None = None) -> DataFrame:
        """Read all loads up to and including `max_load_no`, with the initial load's columns plus `load_no`."""
        base_df = self.first(dataset).withColumn(LOAD_NO, lit(FIRST_LOAD))
        if max_load_no == FIRST_LOAD:
            return base_df
        delta_df = self.updates(dataset).select(*base_df.columns)
        return base_df.unionByName(
            delta_df
            if max_load_no is None
            else delta_df.filter(col(LOAD_NO) <= max_load_no)
        )

    def _first_file(self, dataset: Dataset) -> str:
        return next(filter(self._has, dataset.first_files), dataset.first_files[0])

    def _has(self, file_name: str) -> bool:
        return file_name in self._opened or self._files.exists(
            join_path(self.folder, file_name)
        )

    def _scan(self, file_name: str) -> DataFrame:
        if file_name not in self._opened:
            self._opened[file_name] = self.spark.read.parquet(
                join_path(self.folder, file_name)
            )
        return self._opened[file_name]
