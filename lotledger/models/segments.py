"""Segment customers by their distribution of return reasons."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotledger.functions.codes import is_non_empty
from lotledger.operators.groups import with_row_number
from lotledger.operators.joins import lookup_join
from lotledger.plans.return_lines import with_return_header
from lotledger.sources.extract import Source, open_extract
from lotledger.sources.schemas import RETURN_KEY, RETURN_LINES
from lotledger.sources.scratch import materialize


def customer_return_segments(
    spark: SparkSession, source: Source, num_segments: int = 6
) -> DataFrame:
    """Assign each customer a segment using k-means on their share of return lines per reason."""
    erp = open_extract(spark, source)
    return_reason_counts = (
        erp[RETURN_LINES]
        .filter(is_non_empty("so_resn_code"))
        .groupBy(*RETURN_KEY, "so_resn_code")
        .count()
    )
    customer_reason_counts = (
        with_return_header(erp, return_reason_counts, "en_cust_key")
        .filter("en_cust_key IS NOT NULL")
        .groupBy(F.col("en_cust_key").alias("customer_key"), "so_resn_code")
        .agg(F.sum("count").alias("lines"))
    )
    customers = materialize(
        _build_customer_features(
            materialize(customer_reason_counts, "customer-reasons")
        ),
        "profiles",
    )
    if customers.isEmpty():
        segmented_df = customers.withColumn("segment", F.lit(0))
    else:
        # The block solver fails when there are fewer distinct feature vectors than segments.
        kmeans = KMeans(
            k=num_segments, predictionCol="segment", seed=0, tol=0.005, solver="row"
        )
        segmented_df = kmeans.fit(customers).transform(customers)
    return segmented_df.select("customer_key", "line_count", "segment")


def _build_customer_features(reason_counts: DataFrame) -> DataFrame:
    """Return each customer's ``line_count`` and a sparse ``features`` vector with one dimension per reason."""
    reasons = reason_counts.select("so_resn_code", F.lit(0).alias("list")).distinct()
    reasons = with_row_number(
        materialize(reasons, "reasons"), ["list"], ["so_resn_code"], "place"
    )
    entries = F.sort_array(
        F.collect_list(F.struct((F.col("place") - 1).alias("index"), "lines"))
    )
    customers = lookup_join(reason_counts, reasons, ["so_resn_code"]).groupBy(
        "customer_key"
    )
    customers = customers.agg(
        F.sum("lines").alias("line_count"), entries.alias("entries")
    )

    # Spark SQL has no sparse vector constructor, but can parse one from the JSON of its storage format.
    shares = F.transform("entries.lines", lambda count: count / F.col("line_count"))
    fields = {
        "type": F.lit(0),
        "size": F.lit(reasons.count()),
        "indices": F.col("entries.index"),
        "values": shares,
    }
    vector_struct = F.struct(
        F.struct(*(value.alias(name) for name, value in fields.items())).alias(
            "features"
        )
    )
    vector = F.from_json(
        F.to_json(vector_struct), StructType().add("features", VectorUDT())
    )["features"]
    return customers.select("customer_key", "line_count", vector.alias("features"))
