"""Cleaned sales, clustered for data skipping on product and account lookups.

Raw sales cannot be pruned by product, because the name must be resolved first. Here they are stored with canonical
names, sorted by product, account and date, in small row groups. Parquet's min/max statistics then prune nearly all row
groups, and a Bloom filter skips those whose account range spans the requested account without containing it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetrail.operators import features
from sharetrail.operators.cleaning import SALE_COLUMNS
from sharetrail.operators.monthly import monthly_units
from sharetrail.operators.validation import require_columns
from sharetrail.settings import DEFAULT_SETTINGS, FeatureSettings
from sharetrail.sources.store import Store

ROW_GROUP_BYTES = 8 * 2**20

_SORT_COLUMNS = ("product_name", "acct_id", "date")
# Minimum bytes per account in a row group, used to size the Bloom filter.
_BYTES_PER_ACCOUNT = 40


class ClusteredSales:
    """Clustered sales, stored with precomputed monthly market totals so that lookups avoid a full scan."""

    def __init__(self, store: Store) -> None:
        self.store = store

    def write(self, sales: DataFrame, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
        """Overwrite the stored sales in one shuffle. Range partitioning splits skewed accounts across partitions."""
        sales = require_columns(sales, SALE_COLUMNS, "sales")
        ordered = sales.repartitionByRange(
            *_SORT_COLUMNS, F.xxhash64(*SALE_COLUMNS)
        ).sortWithinPartitions(*_SORT_COLUMNS)
        options = {
            "parquet.block.size": row_group_bytes,
            "parquet.bloom.filter.enabled#acct_id": True,
            "parquet.bloom.filter.expected.ndv#acct_id": row_group_bytes
            // _BYTES_PER_ACCOUNT,
            # Parquet omits the Bloom filter for dictionary-encoded columns, and the dictionary is far larger to read.
            "parquet.enable.dictionary#acct_id": False,
        }
        with self.store.commit() as transaction:
            transaction.replace(
                "market",
                monthly_units(transaction.replace("sales", ordered, options=options)),
            )

    def lookup(
        self, product: str | None = None, account: str | None = None
    ) -> DataFrame:
        """Return sales filtered by product, account or both. Names and ids must match exactly."""
        return _filter_sales(self.store.latest().read("sales"), product, account)

    def market_share(
        self, account: str, settings: FeatureSettings = DEFAULT_SETTINGS
    ) -> DataFrame:
        """Compute one account's rows of the market share table using only its own sales and the stored totals."""
        snapshot = self.store.latest()
        sums = monthly_units(
            _filter_sales(snapshot.read("sales"), settings.focus_product, account),
            "acct_id",
        )
        return features.MARKET_SHARE.build(
            features.build_histories(sums, market_sums=snapshot.read("market")),
            settings,
        )


def _filter_sales(
    sales: DataFrame, product: str | None, account: str | None
) -> DataFrame:
    for column, value in (("product_name", product), ("acct_id", account)):
        sales = sales if value is None else sales.filter(F.col(column) == value)
    return sales
