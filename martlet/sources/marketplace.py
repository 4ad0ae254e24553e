"""A single access point for the marketplace source tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martlet.functions.expressions import is_in
from martlet.operators.joins import salted_join, prefilter_by_keys
from martlet.operators.skew import HotKeyTable, find_hot_keys
from martlet.sources.schemas import MART_SOURCES, SCHEMAS, SchemaError
from martlet.sources.scratch import stage
from martlet.sources.table import Table

# Session config for the type of buyer, customer and order ids: ``bigint`` or ``string``. Inferred from the
# first table read by default, so it is only needed for a stream that starts before any input file exists.
ID_TYPE_SETTING = "spark.martlet.idType"

CATALOG_PREFIX = "catalog:"
STORED_PREFIX = "stored:"


class Marketplace:
    """Source tables keyed by role. Each is loaded and validated against its schema on first use."""

    def __init__(
        self,
        spark: SparkSession,
        load_table: Callable[[str], DataFrame],
        id_type: str | None = None,
    ):
        self.spark = spark
        self.hot = HotKeys(self)
        self.as_stored = load_table
        self._id_type = id_type or spark.conf.get(ID_TYPE_SETTING, None)
        self._labels: dict[str, str] = {}
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, source: str) -> Marketplace:
        """Load tables from a folder, ``catalog:<namespace>``, or ``stored:<folder>`` for tables written by a job."""
        if source.startswith(CATALOG_PREFIX):
            return cls.from_catalog(
                spark, get_catalog_table_names(source.removeprefix(CATALOG_PREFIX))
            )
        if source.startswith(STORED_PREFIX):
            return cls(
                spark,
                lambda role: get_stored_table(
                    spark, source.removeprefix(STORED_PREFIX), role
                ).read(),
            )
        return cls.from_folder(spark, source)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, id_type: str | None = None
    ) -> Marketplace:
        """Load each table from ``<folder>/<table name>.parquet``, which may be a file or a folder of files."""
        return cls(
            spark, lambda role: spark.read.parquet(table_path(folder, role)), id_type
        )

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        table_names: dict[str, str],
        id_type: str | None = None,
    ) -> Marketplace:
        """Load catalog tables or views by role, e.g. ``{"users": "shop.users", "orders": "shop.orders"}``."""

        def load_table(role: str) -> DataFrame:
            if role not in table_names or not spark.catalog.tableExists(
                table_names[role]
            ):
                raise SchemaError(
                    f"{table_names.get(role, role)}: the catalog has no such table"
                )
            return spark.table(table_names[role])

        market = cls(spark, load_table, id_type)
        market._labels = table_names
        return market

    @classmethod
    def from_frames(
        cls, spark: SparkSession, id_type: str | None = None, **dfs: DataFrame
    ) -> Marketplace:
        """Build a marketplace from DataFrames keyed by role. Omitted tables are empty."""
        inferred_id_types = (
            SCHEMAS[role].id_type_of(df) for role, df in dfs.items() if role in SCHEMAS
        )
        id_type = (
            id_type
            or spark.conf.get(ID_TYPE_SETTING, None)
            or next(inferred_id_types, "bigint")
        )
        return cls(
            spark, lambda role: _empty_table(spark, role, id_type), id_type
        ).replacing(**dfs)

    @property
    def id_type(self) -> str:
        """The data type shared by all id columns."""
        return self._id_type or dict(self.users.dtypes)["buyer_id"]

    def replacing(self, **dfs: DataFrame) -> Marketplace:
        """Return a copy with the tables for the given roles replaced."""
        if unknown_roles := sorted(set(dfs) - set(SCHEMAS)):
            raise ValueError(
                f"unknown table roles {unknown_roles}; choose from {list(SCHEMAS)}"
            )
        return Marketplace(
            self.spark,
            lambda role: dfs[role] if role in dfs else self.table(role),
            self.id_type,
        )

    def without(self, *roles: str) -> Marketplace:
        """Return a copy with the given tables empty, so Spark prunes their scans and joins from the query plan."""
        return self.revised(
            **{role: _empty_table(self.spark, role, self.id_type) for role in roles}
        )

    def revised(self, **dfs: DataFrame) -> Marketplace:
        """Like ``replacing``, but reuse the sampled hot keys. Use for later versions or subsets of the same tables."""
        market = self.replacing(**dfs)
        market.hot = self.hot
        return market

    def narrowed_to(self, orders: DataFrame) -> Marketplace:
        """Return a copy limited to the materialized ``orders``, with accounts prefiltered to roughly their buyers."""
        market = self.replacing(
            orders=orders, users=prefilter_by_keys(self.users, orders, ["buyer_id"])
        )
        market.hot.accounts = self.hot.accounts
        return market

    def table(self, role: str, needing: str | None = None) -> DataFrame:
        """Return the table for ``role``, conformed to its schema. ``needing`` makes an optional column required."""
        schema = SCHEMAS[role]
        label = self._labels.get(role, SCHEMAS[role].name)
        if role not in self._tables:
            raw_df = self.as_stored(role)
            self._id_type = self._id_type or schema.id_type_of(raw_df)
            self._tables[role] = schema.conform(raw_df, self._id_type, label)
        if needing and needing not in self._tables[role].columns:
            raise SchemaError(
                f"{label}: column {needing} ({schema.types()[needing]}) is missing; this job needs it"
            )
        return self._tables[role]

    def validate(self) -> Marketplace:
        """Validate all five mart sources eagerly instead of on first read."""
        for role in MART_SOURCES:
            self.table(role)
        return self

    @property
    def users(self) -> DataFrame:
        """Buyer accounts with their customer and region."""
        return self.table("users")

    @property
    def orders(self) -> DataFrame:
        """Orders of any status."""
        return self.table("orders")

    @property
    def items(self) -> DataFrame:
        """One row per unit ordered."""
        return self.table("items")

    @property
    def payments(self) -> DataFrame:
        """One row per payment."""
        return self.table("payments")

    @property
    def reviews(self) -> DataFrame:
        """One row per review."""
        return self.table("reviews")

    def join_on_buyer(self, orders: DataFrame, accounts: DataFrame) -> DataFrame:
        """Join DataFrames derived from orders and accounts on ``buyer_id``, salting hot keys on either side."""
        return salted_join(
            orders,
            accounts,
            "buyer_id",
            hot_left=self.hot.buyers,
            hot_right=self.hot.accounts,
        )


class HotKeys:
    """Skewed marketplace keys that have too many rows for a single task. Each list is sampled on first use."""

    def __init__(self, market: Marketplace):
        self._market = market

    @cached_property
    def buyers(self) -> list:
        """Hot buyer ids in the orders table, such as resellers."""
        return find_hot_keys(self._market.orders, "buyer_id")

    @cached_property
    def accounts(self) -> list:
        """Hot non-null buyer ids in the users table, such as a placeholder id."""
        return [
            buyer_id
            for buyer_id in find_hot_keys(self._market.users, "buyer_id")
            if buyer_id is not None
        ]

    @cached_property
    def orders(self) -> list:
        """Hot order ids. Includes every order of a hot account, because the join to accounts fans them out."""
        hot_keys = find_hot_keys(self._market.orders, "order_id")
        if self.accounts:
            hot_account_orders = self._market.orders.filter(
                is_in("buyer_id", self.accounts)
            ).select("order_id")
            fanout_order_ids = stage(hot_account_orders.distinct())
            hot_keys += (
                []
                if fanout_order_ids.isEmpty()
                else [None, HotKeyTable(fanout_order_ids)]
            )
        return hot_keys

    @property
    def known_orders(self) -> list:
        """Hot order ids excluding null, for inputs whose ``order_id`` is never null."""
        return [key for key in self.orders if key is not None]


def table_path(folder: str, role: str) -> str:
    """Return the path of the table for ``role`` in a source folder."""
    return f"{folder}/{SCHEMAS[role].name}.parquet"


def get_catalog_table_names(namespace: str) -> dict[str, str]:
    """Map each role to its table in ``namespace``. Names match those in a folder, without the ``market_`` prefix."""
    return {
        role: f"{namespace}.{schema.name.removeprefix('market_')}"
        for role, schema in SCHEMAS.items()
    }


def get_stored_table(spark: SparkSession, folder: str, role: str) -> Table:
    """Return the ``Table`` for ``role`` in the output folder of a job that writes source tables."""
    return Table(spark, f"{folder}/{SCHEMAS[role].name}")


def _empty_table(spark: SparkSession, role: str, id_type: str) -> DataFrame:
    columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in SCHEMAS[role].types(id_type).items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")
