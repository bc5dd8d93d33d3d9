"""What each landing of payment files changes in the contracts' collections.

Files of both payment feeds land during the day, and a file that lands again
replaces its earlier rows. A payment therefore adds to its contract's totals at
the landing that brings it, and takes the same amount away at the next landing
of its file. Since totals are sums, these moves can be added up in any order:
rows may arrive late, or one landing in several batches.

Each trigger keeps its rows, summed by what decides whether they count, and
publishes how the moves of the files it brought differ from those known before.
Contracts that a landing leaves alone appear nowhere. Both are written to
folders named for the trigger, which a replay after a failure writes again, so
no change is lost or counted twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loanroll.functions.numbers import MONEY
from loanroll.operators import payments
from loanroll.schemas import INPUTS
from loanroll.sources.folders import complete_folders

LANDING = StructType().add("landing_no", "long").add("file_name", "string")
FILE = ["feed", "file_name"]
MOVE = ["contract_id", "landing_no"]
TOTALS = ("emi_collected", "lpp_collected")
BATCH = "batch-"


def read_landings(
    spark: SparkSession, path: str, name: str, base_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming read of landed rows of input ``name``, with their landing and file.

    ``path`` is a folder or a glob; ``base_path`` is its folder when ``path`` is a glob of files.
    """
    reader = spark.readStream.schema(StructType(LANDING.fields + INPUTS[name].fields))
    options = {"basePath": base_path, "maxFilesPerTrigger": max_files_per_trigger}
    return reader.options(**{k: v for k, v in options.items() if v is not None}).parquet(path)


def landed_payments(
    landed_normal: DataFrame,
    landed_hybrid: DataFrame,
    old_payments_normal: DataFrame,
    old_payments_hybrid: DataFrame,
    report_date: _dt.date,
) -> DataFrame:
    """Landed rows of both feeds in one layout, tagged.

    Rows that their feed's rules leave out lose their contract but stay, since they may be
    all that tells of a file's landing.
    """
    kept_normal = payments.from_month(F.lit(report_date)) & ~payments.is_balance_transfer() & ~payments.is_relief()
    normal = payments.tag_old_payments(
        landed_normal.withColumn("contract_id", F.when(kept_normal, F.col("contract_id"))),
        payments.distinct_keys(old_payments_normal, "transaction_id"),
        "transaction_id",
    )
    hybrid = payments.tag_old_payments(
        landed_hybrid.withColumn("contract_id", F.when(payments.is_transaction(), F.col("contract_id"))),
        payments.distinct_keys(old_payments_hybrid, "narration"),
        "narration",
    )
    return payments.normal_layout(normal, *LANDING.names).unionByName(payments.hybrid_layout(hybrid, *LANDING.names))


def _moves(rows: DataFrame) -> DataFrame:
    """Each sum at the landing that brings it and, taken away, at the next landing of its file."""
    landings = rows.select(*FILE, "landing_no").distinct()
    following = F.lead("landing_no").over(Window.partitionBy(*FILE).orderBy("landing_no"))
    both = F.array(
        F.struct("landing_no", F.lit(1).alias("sign")), F.struct(F.col("next_landing").alias("landing_no"), F.lit(-1).alias("sign"))
    )
    return (
        rows.where("contract_id is not null")
        .join(landings.withColumn("next_landing", following), [*FILE, "landing_no"])
        .withColumn("move", F.explode(both))
        .where("move.landing_no is not null")
        .select(
            "contract_id", "received_date", "auto_debit", "tagged", F.col("move.landing_no").alias("landing_no"),
            *((F.col(part) * F.col("move.sign")).cast("decimal(28,2)").alias(part) for part in ("emi", "lpp")),
        )
    )


def start_intraday_changes(
    landed: DataFrame, prior_report: DataFrame, output_path: str, checkpoint_location: str, available_now: bool = False
) -> StreamingQuery:
    """Publish what each trigger of ``landed_payments`` rows changes, under ``output_path``.

    With ``available_now`` the query processes every file present and stops. A restarted
    query resumes from its checkpoint folder. A new checkpoint folder needs a new output path.
    """
    spark = landed.sparkSession
    kept, published = f"{output_path}/received", f"{output_path}/moves"

    def publish(batch: DataFrame, batch_id: int) -> None:
        name = f"{BATCH}{batch_id:012d}"
        (
            batch.groupBy(
                *FILE, "landing_no", "contract_id", "received_date", payments.is_auto_debit(F.col("payment_mode")).alias("auto_debit"), "tagged"
            )
            .agg(F.sum("emi").alias("emi"), F.sum("lpp").alias("lpp"))
            .withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite").parquet(f"{kept}/{name}")
        )
        # A replayed trigger must not see what came after it.
        so_far = [f for f in complete_folders(spark, f"{kept}/{BATCH}*") if f.rsplit("/", 1)[1] <= name]
        files = spark.read.parquet(f"{kept}/{name}").select(*FILE).distinct()
        rows = spark.read.parquet(*so_far).join(files, FILE, "left_semi")
        known = _moves(rows.where(F.col("batch") < batch_id))
        news = _moves(rows).unionByName(known.withColumns({part: -F.col(part) for part in ("emi", "lpp")}))
        changed = payments.judged_totals(news, prior_report, MOVE).where("emi_collected <> 0 or lpp_collected <> 0")
        changed.write.mode("overwrite").parquet(f"{published}/{name}")

    writer = landed.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_location).queryName("intraday_changes")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_intraday_changes(spark: SparkSession, output_path: str, opening: DataFrame) -> DataFrame:
    """Contracts' new totals after each landing that changed them.

    ``opening`` holds the totals before the first landing, as the daily report combines them.
    """
    folders = complete_folders(spark, f"{output_path}/moves/{BATCH}*")
    moves = spark.read.parquet(*folders) if folders else opening.withColumn("landing_no", F.lit(0).cast("long")).limit(0)
    changes = moves.groupBy(*MOVE).agg(*(F.sum(c).alias(c) for c in TOTALS)).where("emi_collected <> 0 or lpp_collected <> 0")
    start = opening.select("contract_id", *(F.col(c).alias(f"opening_{c}") for c in TOTALS))
    line = Window.partitionBy("contract_id").orderBy("landing_no")
    totals = [
        (F.coalesce(f"opening_{c}", F.lit(0)) + F.sum(c).over(line)).cast(MONEY).alias(c) for c in TOTALS
    ]
    return changes.join(start, "contract_id", "left").select(*MOVE, *totals)
