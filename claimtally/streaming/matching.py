"""Join the claims stream to the sales stream.

A stream-stream join would put all claims with a placeholder sale id into one state partition. To avoid that skew, a
claim looks up its sale in one of two places instead.

*In a table*, ``arrived_sales``, that is bucketed by id and written in bulk, which ingests a backlog quickly. The
state store then only identifies new claims. A batch with many claims scans the stored sales, but never shuffles them.

*In the state store*, through an aggregate that serves as an index, with one row per sale id and one per claim. A claim
requests its sale by updating that sale's row, which makes Spark emit the row. Requests for the same sale are
partially aggregated before the shuffle. Each sale costs a state read and write, but the cost of a batch does not grow
with the sales history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, isnull, lit, when
from pyspark.sql.types import IntegerType, StructField, StructType

from claimtally.defaults import FIRST_YEAR_DAYS
from claimtally.operators.arrivals import BatchChanges
from claimtally.operators.history import read_by_keys, delete_by_keys
from claimtally.operators.skew import find_hot_keys, lookup_join, aggregate_hot_keys
from claimtally.operators.totals import union_by_name
from claimtally.plans.incremental import ExperienceLedger, append_to_ledger
from claimtally.schema import SALES, WARRANTY
from claimtally.sources.editions import Edition, OutputFolder
from claimtally.sources.storage import materialise
from claimtally.sources.tables import stream_table
from claimtally.streaming.runner import TriggerConfig, current_batch_id, run_stream

_ARRIVED_SALES = "arrived_sales"
_EARLY_CLAIMS = "early_claims"
_SALE_DETAILS = ["sale_date", "store_id", "product_id"]
_MATCH_SCHEMA = StructType(
    [
        *WARRANTY.struct,
        *(SALES.struct[name] for name in _SALE_DETAILS),
        StructField("days_to_claim", IntegerType()),
    ]
)


def _stream_state_updates(sales: DataFrame, claims: DataFrame) -> DataFrame:
    """Emit, in update mode, each batch's sales and claims plus any requested sales that have already arrived.

    Sale rows have a null ``claim_id``. ``is_new`` flags a first occurrence and ``asked_now`` a sale referenced by a
    claim in this batch. ``awaited`` flags a new sale that claims in earlier batches requested before it arrived.
    """
    claims = claims.dropna(subset="sale_id")
    events = union_by_name(
        [sales, claims, claims.select("sale_id", lit(True).alias("asks"))]
    )
    batch_cols = {
        "arrived": when(isnull("asks"), col("batch")),
        "asked": when(col("asks"), col("batch")),
    }
    events = events.withColumn(
        "batch", current_batch_id(sales.sparkSession)
    ).withColumns(batch_cols)
    detail_cols = [
        name
        for name in sales.columns + claims.columns
        if name not in ("sale_id", "claim_id")
    ]
    current_batch = F.max(coalesce("arrived", "asked"))
    is_new = F.min("arrived") == current_batch
    index = events.groupBy("sale_id", "claim_id").agg(
        *[F.max(name).alias(name) for name in detail_cols],
        is_new.alias("is_new"),
        (F.max("asked") == current_batch).alias("asked_now"),
        (is_new & (F.min("asked") < current_batch)).alias("awaited"),
    )
    return index.dropna(subset="is_new")


def _stream_arrivals(sales: DataFrame, claims: DataFrame) -> DataFrame:
    """Emit, in update mode, all of each batch's sales and its deduplicated, previously unseen claims.

    Sale rows have a null ``claim_id``. Only the claims go through the state store.
    """
    keys = ["sale_id", "claim_id"]
    detail_aggs = [
        F.max(name).alias(name) for name in claims.columns if name not in keys
    ]
    with_batch_id = claims.dropna(subset=keys).withColumn(
        "batch", current_batch_id(claims.sparkSession)
    )
    index = with_batch_id.groupBy(*keys).agg(
        *detail_aggs, (F.min("batch") == F.max("batch")).alias("is_new")
    )
    return union_by_name(
        [sales.dropna(subset="sale_id"), index.filter("is_new").drop("is_new")]
    )


def _match_claims_to_sales(
    new_claims: DataFrame, asked: DataFrame, arrived: DataFrame, edition: Edition
) -> DataFrame:
    """Return the claims matched in this batch, joined with their sale details.

    New claims are joined to the sales in ``asked``. A claim that arrives before its sale is buffered in
    ``early_claims``, then matched and removed once the sale appears in ``arrived``.
    """

    def join_sale_details(claims: DataFrame, sales: DataFrame, how: str) -> DataFrame:
        details = sales.select("sale_id", *_SALE_DETAILS, lit(True).alias("found"))
        return lookup_join(
            claims, details, "sale_id", how, find_hot_keys(claims, "sale_id")
        )

    joined = join_sale_details(new_claims, asked, "left")
    matched = joined.filter("found")
    if _EARLY_CLAIMS in edition.table_names and not arrived.isEmpty():
        early_claims = delete_by_keys(edition, _EARLY_CLAIMS, arrived.select("sale_id"))
        matched = matched.unionByName(join_sale_details(early_claims, arrived, "inner"))
    edition.append(
        _EARLY_CLAIMS, joined.filter(col("found").isNull()).select(WARRANTY.columns)
    )
    return matched


def _match_from_state(batch: DataFrame, edition: Edition) -> DataFrame:
    """Return the new claim-sale matches in a batch from :func:`_stream_state_updates`."""
    new_claims = batch.filter(col("claim_id").isNotNull() & col("is_new")).select(
        WARRANTY.columns
    )
    return _match_claims_to_sales(
        new_claims, batch.filter("asked_now"), batch.filter("awaited"), edition
    )


def _match_from_table(batch: DataFrame, edition: Edition) -> DataFrame:
    """Return the new matches in a batch from :func:`_stream_arrivals`, appending its sales to ``arrived_sales``.

    Sales are deduplicated only within the batch, so the append does not need to read earlier sales.
    """

    def deduplicate_sales(df: DataFrame) -> DataFrame:
        return df.groupBy("sale_id").agg(
            *[F.max(name).alias(name) for name in _SALE_DETAILS]
        )

    sales = batch.filter(col("claim_id").isNull()).select("sale_id", *_SALE_DETAILS)
    sales = aggregate_hot_keys(
        sales, "sale_id", deduplicate_sales, find_hot_keys(sales, "sale_id")
    )
    # Non-hot keys have few duplicates, so they are deduplicated after the shuffle that bucketing needs anyway.
    sales = sales.repartition(
        int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions")), "sale_id"
    )
    arrived = edition.append(
        _ARRIVED_SALES, deduplicate_sales(sales), bucket_by="sale_id"
    )

    new_claims = batch.filter(col("claim_id").isNotNull()).select(WARRANTY.columns)
    asked = materialise(
        deduplicate_sales(
            read_by_keys(edition, _ARRIVED_SALES, new_claims.select("sale_id"))
        ),
        "claimed-sales",
    )
    return _match_claims_to_sales(new_claims, asked, arrived, edition)


def stream_claim_sale_match(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    *,
    within_days: int = FIRST_YEAR_DAYS,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each claim filed ``within_days`` of its sale to ``matched_claims``, once both have arrived.

    They may arrive in either order, and late data is never dropped.
    """
    sales = stream_table(spark, folder, SALES, pace.files_per_batch).select(
        "sale_id", *_SALE_DETAILS
    )
    claims = stream_table(spark, folder, WARRANTY, pace.files_per_batch)
    sales = sales.dropna(subset="sale_date")
    claims = claims.dropna(subset="claim_date")
    output = OutputFolder(spark, output_dir)
    published_tables = output.current().table_names
    if _EARLY_CLAIMS in published_tables and _ARRIVED_SALES not in published_tables:
        # An output folder that started with state-based matching has its sales only in state, so it must keep using it.
        affects_claims = col("claim_id").isNotNull() | col("asked_now") | col("awaited")
        stream, match_fn = (
            _stream_state_updates(sales, claims).filter(affects_claims),
            _match_from_state,
        )
    else:
        stream, match_fn = _stream_arrivals(sales, claims), _match_from_table

    def append_matches(batch: DataFrame, edition: Edition) -> None:
        matched = match_fn(batch, edition).withColumn(
            "days_to_claim", datediff("claim_date", "sale_date")
        )
        within_window = matched.filter(col("days_to_claim").between(0, within_days))
        edition.append("matched_claims", within_window.select(_MATCH_SCHEMA.names))

    edition = run_stream(stream, output, append_matches, pace, "update")
    return edition.read_or_empty("matched_claims", _MATCH_SCHEMA)


def stream_experience_refresh(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update the monthly experience per product from the sales and claims streams.

    Produces the same table as :class:`ExperienceLedger` without reading earlier sales in each batch. Do not mix
    streaming and named batches in one output folder: neither tracks what the other has counted.
    """
    sales, claims = (
        stream_table(spark, folder, table, pace.files_per_batch)
        for table in (SALES, WARRANTY)
    )

    def update_ledger(batch: DataFrame, edition: Edition) -> None:
        new_sales = batch.filter(col("claim_id").isNull() & col("is_new"))
        append_to_ledger(
            edition,
            BatchChanges(
                new_sales,
                _match_from_state(batch, edition).withColumn("claims", lit(1)),
            ),
        )

    output = OutputFolder(spark, output_dir)
    run_stream(
        _stream_state_updates(sales, claims), output, update_ledger, pace, "update"
    )
    return ExperienceLedger(spark, output.path).read()
