"""Structured Streaming over landed drops.

The stream source is the bronze landing log: every landing run appends
Parquet files that list the files it landed, so a file-source stream over
the log sees each newly landed file once.  A micro-batch therefore carries
whole drops; ``foreachBatch`` applies them in drop order, reading each drop's
rows from bronze with ordinary batch reads.

Outputs are stored in folders keyed by drop (or by batch), and each is
computed only from what earlier batches committed.  When Spark replays a
micro-batch after a failure, it recomputes and replaces the same folders, so
a restart never duplicates anything; the stream's checkpoint records which
batches are done, so a restarted query resumes after the last committed one.
A progress marker per batch records the drops it applied; a drop older than
one applied by an earlier batch is refused.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.columns import exact_amount, lit_date, money, run_timestamp, to_cents
from tarmac.operators.conform import flights_conform, typed_bookings
from tarmac.operators.events import BOOKING_VALUE_COLUMNS, deal_out, first_receipt
from tarmac.operators.snapshot import merge_snapshot
from tarmac.plans.storage import TableStore, unsorted_writes
from tarmac.plans.warehouse import CURRENCY_RATES, FLIGHT_ATTRIBUTES, RATE_TYPE
from tarmac.sources.bronze import LOG, LOG_SCHEMA, Bronze
from tarmac.sources.feeds import BOOKING_FEED, FLIGHT_FEED, INITIAL_DROP, SEAT_FEED, Feed

# Bookings may arrive this many days after their booking date and still count.
ALLOWED_LATENESS_DAYS = 3
PROGRESS = "_progress"


def landed_files(spark: SparkSession, bronze: Bronze, feeds: tuple[Feed, ...]) -> DataFrame:
    """A stream of landed files of some feeds: ``drop_date, file_name, run_id``."""
    bronze.ensure_log()
    return (
        spark.readStream.schema(LOG_SCHEMA)
        .parquet(f"{bronze.root}/{LOG}")
        .filter(F.col("feed").isin(*[f.file_base for f in feeds]))
        .select("drop_date", "file_name", "run_id")
    )


class DropStream:
    """Apply landed drops, whole and in date order, to stored tables.

    ``other_feeds`` are streamed along with ``feed``; ``name`` keeps streams over one feed apart.
    """

    feed: Feed
    other_feeds: tuple[Feed, ...] = ()
    name: str

    def __init__(self, spark: SparkSession, bronze: Bronze, store: TableStore):
        self.spark = spark
        self.bronze = bronze
        self.store = store
        fs, Path = store._fs, store._Path
        self._fs, self._Path = fs, Path

    # progress markers: one empty folder per finished batch, named by its drops
    def _progress_dir(self) -> str:
        return f"{self.store.root}/{PROGRESS}/{self.name}"

    def applied(self) -> list[tuple[int, date, date]]:
        """``(batch_id, first_drop, last_drop)`` of every finished batch."""
        base = self._Path(self._progress_dir())
        if not self._fs.exists(base):
            return []
        out = []
        for st in self._fs.listStatus(base):
            name = st.getPath().getName()
            if name.startswith("batch="):
                b, first, last = name[len("batch="):].split("_")
                out.append((int(b), date.fromisoformat(first), date.fromisoformat(last)))
        return sorted(out)

    def _mark(self, batch_id: int, first: date, last: date) -> None:
        self._fs.mkdirs(self._Path(f"{self._progress_dir()}/batch={batch_id:010d}_{first}_{last}"))

    def applied_before(self, batch_id: int) -> date | None:
        """Last drop applied by batches before ``batch_id``."""
        lasts = [last for b, _, last in self.applied() if b < batch_id]
        return max(lasts) if lasts else None

    def apply_batch(self, batch_id: int, files: list[tuple], previous: date | None) -> None:
        raise NotImplementedError

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        files = sorted((r["drop_date"], r["file_name"], r["run_id"]) for r in batch.collect())
        if not files:
            return
        previous = self.applied_before(batch_id)
        if previous is not None and files[0][0] <= previous:
            raise ValueError(f"drop {files[0][0]} arrived after drop {previous} was applied")
        self.apply_batch(batch_id, files, previous)
        self._mark(batch_id, files[0][0], files[-1][0])

    def start(self, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Start the stream; ``available_now`` processes what has landed, then stops."""
        source = landed_files(self.spark, self.bronze, (self.feed, *self.other_feeds))
        writer = source.writeStream.foreachBatch(self._batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run(self, checkpoint: str) -> None:
        """Process every landed drop not processed yet, then return."""
        q = self.start(checkpoint, available_now=True)
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


class BookingStream(DropStream):
    """Insert-only intake of bookings, with daily totals kept up to date.

    A batch's bookings are reduced to one row per key (earliest drop, least
    row within it), checked against every key committed by earlier batches
    (keys are never forgotten), and appended to ``silver_bookings`` in
    folders by first drop.  ``daily_revenue`` and ``late_counts`` are running
    totals per booking date, updated with the bookings the batch added and
    published once per batch; a late booking updates the day it belongs to.
    """

    feed = BOOKING_FEED
    name = "bookings"
    table = "silver_bookings"

    def __init__(self, spark, bronze, store, lateness_days: int = ALLOWED_LATENESS_DAYS,
                 initial: date = INITIAL_DROP):
        super().__init__(spark, bronze, store)
        self.lateness_days = lateness_days
        self.initial = initial

    def _silver(self) -> str:
        return self.store.table_dir(self.table)

    def committed_bookings(self, through: date | None) -> DataFrame | None:
        if through is None or not self._fs.exists(self._Path(self._silver())):
            return None
        df = self.spark.read.parquet(self._silver())
        return df.filter(F.col("drop") <= lit_date(through))

    def take_in(self, files: list[tuple], previous: date | None) -> DataFrame:
        """Store the bookings of ``files`` that no earlier batch has, and return them."""
        rows = typed_bookings(self.bronze.file_rows(self.feed, files))
        fresh = first_receipt(rows, "booking_id", BOOKING_VALUE_COLUMNS)
        known = self.committed_bookings(previous)
        if known is not None:
            fresh = fresh.join(known.select("booking_id"), "booking_id", "left_anti")
        new = fresh.select(
            "booking_id", *BOOKING_VALUE_COLUMNS, run_timestamp("first_drop").alias("insert_timestamp"),
            F.col("first_drop").alias("drop"),
        )
        with unsorted_writes(self.spark):
            (
                new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("drop").parquet(self._silver())
            )
        first, last = files[0][0], files[-1][0]
        return self.spark.read.parquet(self._silver()).filter(
            (F.col("drop") >= lit_date(first)) & (F.col("drop") <= lit_date(last))
        )

    def apply_batch(self, batch_id: int, files: list[tuple], previous: date | None) -> None:
        added = self.take_in(files, previous)

        rates = F.broadcast(self.spark.createDataFrame(
            [(c, r) for c, r in CURRENCY_RATES], "currency string, rate string"
        ).select("currency", F.col("rate").cast(RATE_TYPE).alias("_rate")))
        priced = added.join(rates, "currency", "left").select(
            "booking_date", "currency", exact_amount("amount").alias("_amount"),
            to_cents(exact_amount("amount"), F.col("_rate")).alias("_eur"),
        )
        revenue = priced.groupBy("booking_date", "currency").agg(
            F.count(F.lit(1)).alias("nb_bookings"),
            F.sum("_amount").cast("decimal(38,6)").alias("revenue"),
            F.sum("_eur").cast("decimal(38,2)").alias("revenue_eur"),
        )
        self._accumulate("daily_revenue", batch_id, revenue, ["booking_date", "currency"],
                         ["nb_bookings", "revenue", "revenue_eur"])

        lag = F.datediff(F.col("drop"), F.col("booking_date"))
        accepted = (F.col("drop") == lit_date(self.initial)) | F.coalesce(lag <= self.lateness_days, F.lit(False))
        counts = added.groupBy("booking_date").agg(
            F.count(F.when(accepted, 1)).alias("accepted"),
            F.count(F.when(~accepted, 1)).alias("rejected"),
        )
        self._accumulate("late_counts", batch_id, counts, ["booking_date"], ["accepted", "rejected"])

    def _totals_dir(self, table: str, batch_id: int) -> str:
        return f"{self.store.table_dir(table)}/batch={batch_id:010d}"

    def _accumulate(self, table: str, batch_id: int, delta: DataFrame, keys: list[str], values: list[str]) -> None:
        earlier = [b for b, _, _ in self.applied() if b < batch_id]
        rows = delta
        if earlier:
            prev = self.spark.read.parquet(self._totals_dir(table, max(earlier)))
            rows = prev.select(*keys, *values).unionByName(delta)
        totals = rows.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
        totals.write.mode("overwrite").parquet(self._totals_dir(table, batch_id))

    def _latest(self, table: str) -> DataFrame:
        done = self.applied()
        if not done:
            raise FileNotFoundError(f"no batch of {table} has finished")
        return self.spark.read.parquet(self._totals_dir(table, done[-1][0]))

    # published tables
    def bookings(self) -> DataFrame:
        done = self.applied()
        df = self.spark.read.parquet(self._silver())
        if done:
            df = df.filter(F.col("drop") <= lit_date(done[-1][2]))
        return df.select("booking_id", *BOOKING_VALUE_COLUMNS, "insert_timestamp")

    def daily_revenue(self) -> DataFrame:
        return self._latest("daily_revenue").select(
            "booking_date", "currency", F.col("nb_bookings").cast("bigint"),
            money("revenue").alias("revenue"), money("revenue_eur").alias("revenue_eur"),
        )

    def late_counts(self) -> DataFrame:
        return self._latest("late_counts").select(
            "booking_date", F.col("accepted").cast("bigint"), F.col("rejected").cast("bigint")
        )


CABIN = ["flight_id", "seat_class"]
ALERT_SCHEMA = "flight_id string, seat_class string, alert_date date, booked bigint, seats bigint"


class OverbookingStream(BookingStream):
    """Alerts for cabins that hold more bookings than seats, each raised once.

    ``cabins`` keeps every cabin's bookings and seats after each batch.  A batch puts its
    own drops behind that state, so that the first overbooked drop is found however
    many drops it holds; ``alerts`` gets the cabins that no earlier batch has raised.
    """

    other_feeds = (SEAT_FEED,)
    name = "overbooking"
    table = "counted_bookings"

    def apply_batch(self, batch_id: int, files: list[tuple], previous: date | None) -> None:
        of = lambda feed: [f for f in files if f[1].rsplit("/", 1)[-1].startswith(feed.file_base)]
        columns = lambda n, told, seats: [n.cast("bigint").alias("n"), told.alias("told"), seats.cast("bigint").alias("seats")]
        earlier = [b for b, _, _ in self.applied() if b < batch_id]
        changes = []
        if earlier:
            state = self.spark.read.parquet(self._totals_dir("cabins", max(earlier)))
            changes.append(state.select(*CABIN, lit_date(previous).alias("drop"), *columns(F.col("booked"), F.col("known").isNotNull(), F.col("known.seats"))))
        if of(self.feed):
            booked = self.take_in(of(self.feed), previous).filter("flight_id is not null and seat_class is not null")
            changes.append(booked.select(*CABIN, "drop", *columns(F.lit(1), F.lit(False), F.lit(None))))
        if of(SEAT_FEED):
            seats = self.bronze.file_rows(SEAT_FEED, of(SEAT_FEED))
            changes.append(seats.select(*CABIN, F.col("drop_date").alias("drop"), *columns(F.lit(0), F.lit(True), F.col("seats"))))
        per_drop = deal_out(reduce(DataFrame.unionByName, changes), *CABIN).groupBy(*CABIN, "drop").agg(
            F.sum("n").alias("n"), F.max("told").alias("told"), F.max("seats").alias("seats"))
        so_far = Window.partitionBy(*CABIN).orderBy("drop")
        known = F.when(F.col("told"), F.struct("seats"))  # a null told later replaces an earlier number
        after = per_drop.select(
            *CABIN, "drop", F.sum("n").over(so_far).alias("booked"), F.last(known, ignorenulls=True).over(so_far).alias("known")
        )
        cabins = after.groupBy(*CABIN).agg(
            F.max("booked").alias("booked"),
            F.max_by("known", "drop").alias("known"),
            F.min(F.when((F.col("drop") >= lit_date(files[0][0])) & (F.col("booked") > F.col("known.seats")),
                         F.struct(F.col("drop").alias("alert_date"), "booked", "known.seats"))).alias("alert"),
        )
        cabins.write.mode("overwrite").parquet(self._totals_dir("cabins", batch_id))
        new = self.spark.read.parquet(self._totals_dir("cabins", batch_id)).filter("alert is not null").select(*CABIN, "alert.*")
        new.join(self._alerts(earlier), CABIN, "left_anti").write.mode("overwrite").parquet(self._totals_dir("alerts", batch_id))

    def _alerts(self, batches: list[int]) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], ALERT_SCHEMA)
        return self.spark.read.schema(ALERT_SCHEMA).parquet(*[self._totals_dir("alerts", b) for b in batches])

    def alerts(self) -> DataFrame:
        return self._alerts([b for b, _, _ in self.applied()])


class FlightSnapshotStream(DropStream):
    """Merge flight snapshot drops into the flight table, one whole drop at a time.

    The table is written after every drop, so the state after any drop can
    be read back and a replayed batch restarts from the drop before it.
    """

    feed = FLIGHT_FEED
    name = "flights"

    def apply_batch(self, batch_id: int, files: list[tuple], previous: date | None) -> None:
        by_drop: dict[date, list[tuple]] = {}
        for f in files:
            by_drop.setdefault(f[0], []).append(f)
        state_drop = previous
        for drop in sorted(by_drop):
            snapshot = flights_conform(self.bronze.file_rows(self.feed, by_drop[drop])).drop("drop_date")
            if state_drop is None:
                state = self.spark.createDataFrame([], FLIGHT_STATE_SCHEMA)
            else:
                state = self.store.read_drop("silver_flights", state_drop).drop("change")
            merged = merge_snapshot(state, snapshot, "flight_id", FLIGHT_ATTRIBUTES, drop)
            self.store.write_drop(merged, "silver_flights", drop)
            state_drop = drop

    def flights(self) -> DataFrame:
        last = self.applied()[-1][2]
        return self.store.read_drop("silver_flights", last).drop("change")


FLIGHT_STATE_SCHEMA = (
    "flight_id string, flight_number string, airline string, origin_airport_id string, "
    "destination_airport_id string, flight_date date, departure_time string, arrival_time string, "
    "aircraft_type string, is_active boolean, deleted_date date, insert_timestamp timestamp_ntz, "
    "update_timestamp timestamp_ntz"
)
