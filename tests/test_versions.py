"""Tests that the version history of monthly units is independent of delivery batching and supports as-of queries."""

import pytest

from sharetrail.errors import DataQualityError
from sharetrail.incremental.versions import UnitVersions
from sharetrail.operators.products import ProductDictionary
from sharetrail.plans import refreshes
from sharetrail.plans.inputs import Inputs
from sharetrail.sources.store import Store
from tests.helpers import (
    assert_matches_relation,
    assert_rows_equal,
    make_delivery,
    run_reference_sql,
    month,
    record,
    make_sales_file,
    stopping_at_version,
)


def make_sales_file_with_units(*units: int | None) -> str:
    return make_sales_file(*(record(units=amount) for amount in units))


def init_versions(spark, data_dir: str) -> tuple[UnitVersions, Inputs]:
    inputs = Inputs(spark, data_dir)
    versions = UnitVersions(Store(spark), inputs.dictionary)
    versions.load_folder(inputs.files("sales_files"))
    return versions, inputs


@pytest.mark.parametrize("cuts", [[], [1, 5]], ids=["one run", "three runs"])
def test_creates_version_only_on_change_and_supports_as_of_queries(
    spark, data_folder, cuts
):
    contents = [
        make_sales_file_with_units(1, 1),
        make_sales_file_with_units(4),
        make_sales_file_with_units(9)[:-1],
        make_sales_file_with_units(2),
        make_sales_file_with_units(),
        make_sales_file_with_units(2),
        make_sales_file_with_units(None),
    ]
    deliveries = [
        make_delivery(delivery_id, "a.json", content)
        for delivery_id, content in enumerate(contents, start=1)
    ]
    versions, inputs = init_versions(
        spark,
        data_folder(
            sales_files=[("a.json", make_sales_file_with_units(2))],
            sales_refreshes=deliveries,
        ),
    )
    for max_delivery_id in [*cuts, 7]:
        versions.extend(
            inputs.table("sales_refreshes").filter(f"delivery_id <= {max_delivery_id}")
        )
    expected = [
        (1, 2, None, 2),
        (2, 4, 2, 4),
        (3, 2, 4, 5),
        (4, 2, 6, 7),
        (5, 0, 7, None),
    ]
    assert_rows_equal(
        versions.rows(), [("A", "Quandrivex", month(1), *row) for row in expected]
    )
    for as_of_id, units in {None: [2], 1: [2], 3: [4], 5: [], 99: [0]}.items():
        assert_rows_equal(versions.as_of(as_of_id).select("unit_sales"), zip(units))


def test_incremental_runs_are_resumable_and_idempotent(spark, awkward_data):
    versions, inputs = init_versions(spark, awkward_data)
    for max_delivery_id in (20, 60):
        versions.extend(
            inputs.table("sales_refreshes").filter(f"delivery_id <= {max_delivery_id}")
        )
    with stopping_at_version(4, published=False):
        versions.extend(inputs.table("sales_refreshes"))
    for _ in range(2):
        result_df = refreshes.sales_version_history(
            spark, awkward_data, store_dir=versions.store.path
        )
        assert_matches_relation(
            result_df, run_reference_sql(awkward_data, "sales_version_history")
        )
    assert versions.store.latest().version == 4


def test_rejects_out_of_order_delivery_and_changed_dictionary(spark, data_folder):
    versions, inputs = init_versions(
        spark,
        data_folder(
            sales_refreshes=[
                make_delivery(n, "a.json", make_sales_file_with_units(n))
                for n in (1, 2)
            ]
        ),
    )
    deliveries_df = inputs.table("sales_refreshes")
    versions.extend(deliveries_df.filter("delivery_id = 2"))
    with pytest.raises(DataQualityError, match="delivery 1 came after delivery 2"):
        versions.extend(deliveries_df)
    with pytest.raises(ValueError, match="another dictionary"):
        UnitVersions(
            versions.store, ProductDictionary.from_mapping(spark, {"Plimsorin": ["q"]})
        ).extend(deliveries_df)
