"""Tests for enriching transactions with material IDs."""

from lotledger.jobs.reconcile import transactions_with_materials
from lotledger.session import settings
from lotledger.sources.extract import Extract
from lotledger.sources.schemas import ENTERPRISE_PRODUCTS, RETURN_LINES
from tests.extracts import ExtractBuilder
from tests.support import (
    STATIC_SHUFFLE_CONF,
    bag,
    record_plans,
    count_shuffles_with_column,
)


def test_material_lookup_does_not_shuffle_transactions(spark, tmp_path, monkeypatch):
    builder = ExtractBuilder()
    recorded_plans = record_plans(spark, monkeypatch)
    builder.memo(1, [1])
    builder.restock(1, 1, 5, 1)
    erp = Extract.from_folder(spark, builder.write(tmp_path))
    products_df = erp[RETURN_LINES].selectExpr(
        "so_prod_key AS en_prod_key", "'A' AS en_item_key", "'B' AS im_pack_key"
    )
    with settings(spark, STATIC_SHUFFLE_CONF):
        transactions_df = transactions_with_materials(
            spark, erp.replacing({ENTERPRISE_PRODUCTS: products_df})
        )
    assert bag(transactions_df, "material_id") == {("A-B",): 1}
    assert (
        count_shuffles_with_column("system_of_record_natural_id", recorded_plans) == 0
    )
