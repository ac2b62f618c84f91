"""Access to the raw, cleaned and derived tables that jobs read from a data directory."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from sharetrail.operators.cleaning import clean_events, clean_sales
from sharetrail.operators.features import account_features, account_sums
from sharetrail.operators.products import ProductDictionary
from sharetrail.operators.validation import LoadResult
from sharetrail.settings import DEFAULT_SETTINGS, FeatureSettings
from sharetrail.sources import crm_files
from sharetrail.sources.files import is_packed, read_files, ensure_parallelism
from sharetrail.sources.tables import read_table, stream_table


class Inputs:
    """Lazily loads tables from ``data_dir``, so only the tables a job reads need to exist."""

    def __init__(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._files_per_batch = files_per_batch
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a raw table, reusing the DataFrame on later calls."""
        if name not in self._opened:
            self._opened[name] = read_table(self._spark, self._data_dir, name)
        return self._opened[name]

    def stream(self, name: str) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        return stream_table(self._spark, self._data_dir, name, self._files_per_batch)

    def files(
        self, name: str, path: str | None = None, file_filter: Column | None = None
    ) -> DataFrame:
        """Read a whole-file table for parallel parsing, or the files matching ``file_filter`` at ``path`` if given."""
        return (
            read_files(self._spark, path, file_filter)
            if path
            else ensure_parallelism(self.table(name))
        )

    def crm_records(self, path: str | None = None) -> DataFrame:
        """Read CRM records as strings from the packed exports, or from the file or directory at ``path`` if given."""
        if path and not is_packed(path):
            return crm_files.filter_records(self._loose_exports(path))
        return crm_files.read_records(self.files("crm_files", path))

    def crm_exports(self, path: str | None = None) -> LoadResult:
        """Load the same records as :meth:`crm_records` into typed events, rejected rows and per-field error counts."""
        if path and not is_packed(path):
            return crm_files.load_parsed_rows(self._loose_exports(path))
        return crm_files.load_crm_files(self.files("crm_files", path))

    @cached_property
    def dictionary(self) -> ProductDictionary:
        """The product alias dictionary."""
        return ProductDictionary(self.table("product_aliases"))

    @cached_property
    def sales(self) -> DataFrame:
        """Direct sales with a date and a known product, using canonical product names."""
        return clean_sales(self.table("sale_records"), self.dictionary)

    @cached_property
    def events(self) -> DataFrame:
        """Own contact events with an account and a valid date."""
        return clean_events(self.table("crm_events"))

    @cached_property
    def rival_events(self) -> DataFrame:
        """Competitor contact events with an account and a valid date."""
        return clean_events(self.table("rival_events"))

    def sums(self, settings: FeatureSettings = DEFAULT_SETTINGS) -> DataFrame:
        """Return the monthly aggregates underlying :meth:`features`, for jobs that extend them before gap filling."""
        return account_sums(self.sales, self.events, settings.focus_product)

    def features(self, settings: FeatureSettings = DEFAULT_SETTINGS) -> DataFrame:
        """Build the feature table from direct sales and own contact events."""
        return account_features(self.sales, self.events, settings)

    def _loose_exports(self, path: str) -> DataFrame:
        return crm_files.parse_loose_files(self._spark, path).drop(
            *crm_files.POSITION_COLUMNS
        )
